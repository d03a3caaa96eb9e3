import datetime
import re

import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import deliveries as d
from tabular_insights.sources.csv import split_fields
from tabular_insights.sources.tables import read_table

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split(line):
    """Read a line character by character."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            at, text = at + 1, ""
            while line[at : at + 2] == '""' or line[at : at + 1] not in ('"', ""):
                text += line[at]
                at += 2 if line[at] == '"' else 1
            if at == len(line) or line[at + 1 : at + 2] not in (",", ""):
                return None
            at += 1
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            text, at = line[at:end] or None, end
        fields.append(text)
        if at == len(line):
            return fields
        at += 1


def value(text, kind):
    """Typed value of a field, and whether the field fits."""
    if kind == "string":
        return text, True
    text = (text or "").strip()
    if not text:
        return None, True
    try:
        if kind == "int":
            number = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else 2**40
            return number, -(2**31) <= number < 2**31
        if kind == "double":
            return (float(text), True) if NUMBER.fullmatch(text) else (None, False)
        return datetime.date.fromisoformat(text.removesuffix(" 00:00:00")), len(text) in (10, 19)
    except ValueError:
        return None, False


def load(line, columns):
    fields = split(line)
    if fields is None or len(fields) != len(columns):
        return None
    values = [value(text, kind) for text, kind in zip(fields, columns.values(), strict=True)]
    return tuple(v for v, _ in values) if all(fits for _, fits in values) and values[0][0] is not None else None


@pytest.mark.parametrize("line", [
    "", ",", ",,", "a,b", 'a,"b,c",d', '"a ""b"" c"', '""', '"",x', '"a', 'a,"b', '"a"b,c', '"a""', '"a" ,b', 'a "b" c,5"', '"a","b"', '"""",1', '"' + 'x""' * 50_000 + '"', "y" * 300_000, '"' + "z," * 100_000 + '"',
])
def test_fields_of_a_line(spark, line):
    assert spark.range(1).select(split_fields(F.lit(line)).alias("f")).first().f == split(line)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_files_load_line_by_line(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    report = {r.file_name: r for r in d.load_warehouse_csv(spark, tables, str(tmp_path)).collect()}
    lines = read_table(spark, tables, d.LINES).orderBy("line_id").collect()
    assert set(report) == {r.file_name for r in lines}
    for begins, (table, columns) in d.DELIVERED.items():
        rows = [r for r in lines if r.line_no > 1 and r.file_name.rpartition("/")[2].startswith(begins)]
        loaded = [load(r.line, columns) for r in rows]
        key = lambda row: [str(v) for v in row]
        written = spark.read.parquet(f"{tmp_path}/staging/{table}").collect()
        assert sorted(map(tuple, written), key=key) == sorted((x for x in loaded if x is not None), key=key)
        for name in {r.file_name for r in rows}:
            own = [(r.line_no, x) for r, x in zip(rows, loaded, strict=True) if r.file_name == name]
            bad = [number for number, x in own if x is None]
            assert tuple(report[name])[1:] == (table, len(own), len(own) - len(bad), len(bad), min(bad, default=None))
        if begins == "Orders":
            found = d.load_csv_orders(spark, tables, str(tmp_path)).orderBy("line_id").collect()
            assert list(map(tuple, found)) == [(r.line_id, *x) for r, x in zip(rows, loaded, strict=True) if x is not None]
    quarantine = spark.read.parquet(f"{tmp_path}/staging/rejected_lines")
    assert quarantine.count() == sum(r.lines_rejected for r in report.values()) > 0
    assert quarantine.where("reason is null or line is null").isEmpty()


def test_quotes_around_non_empty_fields_change_nothing(spark, sf001):
    lines = read_table(spark, sf001, d.LINES)
    again = lambda fields: F.array_join(F.transform(fields, lambda x: F.when(x != "", F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(F.when(x == "", '""').otherwise(""))), ",")
    quoted = lines.withColumn("line", F.coalesce(again(split_fields(F.col("line"))), "line"))
    same = ["line_id", "table_name", "fields", "reason"]
    assert d.read_deliveries(lines).select(*same).exceptAll(d.read_deliveries(quoted).select(*same)).isEmpty()


def test_files_with_a_header_alone_are_reported(spark, tmp_path):
    # Made-up files: one with its header alone, and one of another kind.
    rows = [(1, "a/Products_1.csv", 1, "Product ID"), (2, "a/Notes.csv", 1, "x"), (3, "a/Notes.csv", 2, "y")]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_path}/stg_csv_lines.parquet")
    report = d.load_warehouse_csv(spark, str(tmp_path), f"{tmp_path}/lake").collect()
    assert [tuple(r) for r in report] == [("a/Products_1.csv", "stg_products", 0, 0, 0, None)]
