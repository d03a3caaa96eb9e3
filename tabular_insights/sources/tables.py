"""Reading the raw input tables and writing managed layers.

Raw tables are Parquet datasets named ``<name>.parquet`` inside a tables
folder.  Reads stay lazy so that Catalyst prunes columns and pushes filters
into the scan.  Managed layers are Parquet folders: ``replace_table``
rewrites one as a whole, ``append_table`` adds rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Table property that marks the catalog entries made here.
OWNER = "tabular_insights.layer"


def table_location(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table lazily."""
    return spark.read.parquet(table_location(tables_dir, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Rewrite a managed table as a whole and return a lazy scan of it.

    The new data is written beside the table and takes its place only once it
    is complete, so a failed write leaves the table as it was.  The version
    it replaces stays beside it as ``<path>.replaced-<id>`` for the caller to
    keep or delete.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}.new-{version}")
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table):
        _rename(spark, files, path, f"{path}.replaced-{version}")
    _rename(spark, files, f"{path}.new-{version}", path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _rename(spark: SparkSession, files, old: str, new: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    if not files.rename(path(old), path(new)):
        raise OSError(f"could not rename {old} to {new}")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a managed table, creating it when absent."""
    df.write.mode("append").parquet(path)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Scan a managed table, or None when it has not been written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Expose a written layer as ``database.name`` in the session catalog.

    The namespace is created when absent.  Only an external table that this
    function registered is replaced, which touches catalog metadata and no
    data; any other table of that name is left alone and raises an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"`{database}`.`{name}`"):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        if OWNER not in properties or spark.catalog.getTable(f"`{database}`.`{name}`").tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and was not registered by this library")
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}' TBLPROPERTIES ('{OWNER}' = 'true')")
