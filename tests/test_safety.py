"""Layers survive failed writes, user tables survive registration, and jobs share no state."""

import os

import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.distributions import betainc
from tabular_insights.plans import medallion, survey, warehouse
from tabular_insights.sources.tables import read_table, register_table, replace_table


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    path = f"{tmp_path}/layer"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stop here"):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stop here")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.range(7), path).count() == 7


def test_registration_leaves_tables_of_others_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS safety")
    spark.range(4).write.mode("overwrite").saveAsTable("safety.own")
    spark.range(2).write.parquet(f"{tmp_path}/layer")
    with pytest.raises(ValueError, match="not registered"):
        register_table(spark, "safety", "own", f"{tmp_path}/layer")
    assert spark.table("safety.own").count() == 4
    for _ in range(2):
        register_table(spark, "safety", "layer", f"{tmp_path}/layer")
    assert spark.table("safety.layer").count() == 2
    spark.sql("DROP DATABASE safety CASCADE")


def test_a_replaced_feed_gives_its_new_rows(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "sales_feed")
    for number, rows in enumerate((feed.limit(50), feed.limit(400))):
        rows.write.mode("overwrite").parquet(f"{tmp_path}/sales_feed.parquet")
        expected = medallion.new_landing_rows(spark.read.parquet(f"{tmp_path}/sales_feed.parquet")).count()
        assert medallion.ingest_sales_bronze(spark, str(tmp_path)).count() == expected, number


def test_tables_are_written_to_a_cluster_s_mounted_warehouse(spark, tmp_path, monkeypatch):
    """A file: address can name a mounted folder that all machines share."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    days = spark.createDataFrame([("2020-01-02", "2020-01-05"), ("2020-01-02", None), ("2020-01-02", None)], "order_date string, ship_date string")
    days.select(*[F.to_date(c).alias(c) for c in days.columns]).write.parquet(f"{tmp_path}/stg_orders.parquet")
    assert warehouse.build_date_dimension(spark, str(tmp_path)).count() == 2


def test_incomplete_beta_known_values():
    assert betainc(2, 3, 0.4) == pytest.approx(0.5248, abs=1e-12)
    assert betainc(0.5, 0.5, 0.5) == pytest.approx(0.5, abs=1e-12)
    assert betainc(5e5, 0.5, 0.999999) == pytest.approx(0.3173, abs=1e-3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_holds_what_the_load_rejects(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = {r.table_name: r.n for r in warehouse.quarantined_rows(spark, path).groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    summary = warehouse.staging_load_summary(spark, path).collect()
    assert found == {r.table_name: r.rows_rejected for r in summary if r.rows_rejected}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_audit_of_each_file(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = medallion.bronze_audit_by_batch(spark, path).toPandas()
    assert not rows.duplicated(["landing_file", "check", "column_name"]).any()
    assert (rows.groupby("landing_file").size() == 20).all()
    bronze = medallion.bronze_frame(read_table(spark, path, "sales_feed"))
    emails = rows[(rows["check"] == "missing") & (rows["column_name"] == "email")]
    assert emails["failing"].sum() == bronze.where("email is null").count() and emails["batch_rows"].sum() == bronze.count()


def test_numeric_race_coefficients_agree_with_the_fit(spark, sf001):
    terms = survey.income_regression_numeric(spark, sf001).collect()
    fit = {r.model: r for r in survey.income_regression_fit(spark, sf001).collect()}["race_numeric"]
    assert len(terms) == fit.p and "race" in {r.term for r in terms}
