from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabular_insights.sources.csv import load_staging_csv, read_csv


def test_read_csv_nulls_tokens(spark, tmp_path):
    # Made-up export with an index column, a quoted comma and missing-value tokens.
    path = tmp_path / "export.csv"
    path.write_text('Unnamed: 0,name,price\n0,"Desk, oak",12.5\n1,NA,\n2,Chair,N/A\n', encoding="utf-8")
    rows = read_csv(spark, str(path)).orderBy("Unnamed: 0").collect()
    assert [r["name"] for r in rows] == ["Desk, oak", None, "Chair"]
    assert [r["price"] for r in rows] == ["12.5", None, None]


def test_staging_csv_rejects_bad_lines(spark, tmp_path):
    # Made-up staging file: one line has a non-integer age, one has a doubled quote.
    path = tmp_path / "customers.csv"
    path.write_text('id,name,age\nA-1,"Ann ""Jr""",30\nB-2,Bob,4O\nC-3,Cy,41\n', encoding="utf-8")
    schema = "id string, name string, age int"
    from pyspark.sql.types import _parse_datatype_string

    loaded, rejected = load_staging_csv(spark, str(path), _parse_datatype_string(schema))
    assert sorted((r.id, r.name, r.age) for r in loaded.collect()) == [("A-1", 'Ann "Jr"', 30), ("C-3", "Cy", 41)]
    bad = rejected.collect()
    assert len(bad) == 1 and bad[0].line == "B-2,Bob,4O"
    assert loaded.where(F.col("age").isNull()).count() == 0
    assert loaded.count() == 2 and rejected.count() == 1
    assert sorted(r.id for r in loaded.select("id").collect()) == ["A-1", "C-3"]


def test_staging_csv_of_text_columns_counts_its_rows(spark, tmp_path):
    # Made-up staging file: one line has a field too many, one has no value.
    path = tmp_path / "products.csv"
    path.write_text("id,name\nA,Desk\nB,Chair,x\n,\nC,\n", encoding="utf-8")
    loaded, rejected = load_staging_csv(spark, str(path), StructType.fromDDL("id string, name string"))
    assert loaded.count() == 2 and rejected.count() == 2
    assert sorted(r.id for r in loaded.select("id").collect()) == ["A", "C"]
    assert sorted(r.reason for r in rejected.select("reason").collect()) == ["does not match the staging schema", "holds no value"]


def test_column_fixes(spark):
    from tabular_insights.operators.columns import drop_matching, drop_repeated_columns, project, strip_names

    df = spark.createDataFrame([(0, 1, "a", 2)], ["Unnamed: 0", " price ", "name", "price"])
    cleaned = drop_repeated_columns(strip_names(drop_matching(df)))
    assert cleaned.columns == ["price", "name"]
    assert tuple(cleaned.first()) == (1, "a")
    try:
        project(cleaned, ["name", "nope"])
        raise AssertionError("unknown column accepted")
    except ValueError:
        pass
