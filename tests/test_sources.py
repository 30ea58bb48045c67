"""Reading uploads and their fields, storing tables, and failing on bad values."""

import csv
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import EDGE_CSV, INVOICE_SCHEMA
from tillroll.functions.csv import csv_fields
from tillroll.functions.dates import invoice_time
from tillroll.operators.prepare import prepare_lines
from tillroll.operators.sales import kpis
from tillroll.plans import dashboard, history, sales_load
from tillroll.sources import sinks
from tillroll.sources import uploads as up
from tillroll.sources.sinks import add_new_rows, append_table, replace_path, replace_table


def test_upload_files_from_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    # made-up uploads: the edge table in Latin-1 with Windows line ends, and one with a lower-case column
    with open(os.path.join(folder, "edge.csv"), "wb") as out:
        out.write(EDGE_CSV.replace("\n", "\r\n").encode("latin-1"))
    with open(os.path.join(folder, "lower.csv"), "wb") as out:
        out.write(EDGE_CSV.replace("Country", "country", 1).encode("latin-1"))
    lines = up.read_upload_files(spark, folder)
    status = {r["upload_id"]: (r["status"], r["data_lines"]) for r in up.upload_validation(lines).collect()}
    assert status == {"edge.csv": ("ok", 15), "lower.csv": ("missing_columns", 15)}
    prepared = up.prepare_uploads(lines).collect()
    assert len(prepared) == 13
    assert {r["Description"] for r in prepared} >= {"CAFÉ SET", 'LAMP, 12" TALL'}


def test_failed_replacement_keeps_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "replaced")
    replace_path(spark.range(3), path)
    with pytest.raises(Exception, match="bad line"):
        replace_path(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad line"))).alias("id")), path)
    assert spark.read.parquet(path).count() == 3
    assert replace_path(spark.range(4), path).count() == 4


def test_named_tables_are_replaced_and_appended_to(spark):
    name = "sinks_test_sales"
    assert replace_table(spark.range(2), name).count() == 2
    assert replace_table(spark.table(name).filter("id > 0"), name).count() == 1
    assert append_table(spark.range(2), name).count() == 3
    # other columns, and the type as well
    assert replace_table(spark.range(5).selectExpr("cast(id AS string) AS code"), name).dtypes == [("code", "string")]


def test_a_replacement_that_breaks_keeps_the_old_rows(spark):
    name = "sinks_test_broken"
    before = replace_table(spark.range(3), name)
    breaks = F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad line")).cast("long"))
    for store in (replace_table, append_table):
        with pytest.raises(Exception, match="bad line"):
            store(spark.range(0, 5, 1, 5).select(breaks.alias("id")), name)
        assert spark.table(name).count() == 3
    assert replace_table(spark.range(9), name).count() == 9
    assert before.count() == 3  # whoever reads the old version can finish


def test_new_rows_are_added_once(spark):
    schema = "a string, b double"
    old = [("x", 1.0), ("x", 1.0), (None, None), ("X", None)]
    new = [("x", 1.0), ("x ", 1.0), ("x ", 1.0), (None, None), (None, 2.0), ("X", None)]
    name = "sinks_test_history"
    replace_table(spark.createDataFrame(old, schema), name)
    for _ in range(2):
        found = add_new_rows(spark.createDataFrame(new, schema).select("b", "a"), name)
        assert sorted(map(tuple, found.collect()), key=str) == sorted([*old, ("x ", 1.0), (None, 2.0)], key=str)


def test_a_large_load_leaves_the_stored_rows_where_they_are(spark, monkeypatch):
    computed, plans = sinks._computed, []
    monkeypatch.setattr(sinks, "_computed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or computed(df))
    texts = spark.range(6000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), "id")
    replace_table(texts.where("id < 3001"), "sinks_test_large")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)  # the load is larger, the rows known already are not
    try:
        found = add_new_rows(texts.where("id >= 3000"), "sinks_test_large")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r["id"] for r in found.collect()) == list(range(6000))
    assert re.search("BroadcastHashJoin .*LeftSemi", plans[-1])


def test_invoice_times(spark):
    texts = {"1/7/2024 9:05": "2024-01-07 09:05:00", "01/07/2024 09:05:06": "2024-01-07 09:05:06"}
    texts |= dict.fromkeys(["!1/7/2024 9:05", "2/30/2024 9:05", "2024-01-07 09:05", "1/7/2024", "1/7/2024 9:05 ", "", None])
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select("t", invoice_time(F.col("t")).cast("string").alias("time"))
    assert dict(map(tuple, rows.collect())) == texts


def test_an_invoice_time_is_parsed_once(spark):
    plan = prepare_lines(spark.createDataFrame([], INVOICE_SCHEMA))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") == 1 and "RLIKE" not in plan


def test_stored_tables_of_a_shop_last(spark):
    tables = data_dir("sf0.001/.")  # a spelling that no other test uses, so the tables are new
    once = dashboard.prepared(spark, tables).count()
    assert [dashboard.sink_replace(spark, tables).count() for _ in range(2)] == [once, once]
    start = sales_load.sink_append(spark, tables).count()
    rows = sales_load.cleaned_sales(spark, tables).count()
    assert sales_load.sink_append(spark, tables).count() == start + rows
    assert history.invoice_history_load(spark, tables).exceptAll(history.invoice_history_load(spark, tables)).count() == 0


def test_csv_fields_as_the_csv_module_reads_them(spark):
    lines = [",85123A,MUG,6", ",,,", 'a,"b,c",,"say ""hi"""', "x", '"' + "long, " * 20_000 + '",2', ',"",z']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields(F.col("line")).alias("f")).collect()
    csv.field_size_limit(1 << 20)
    for row in rows:
        assert row["f"] == next(csv.reader([row["line"]]))


def test_reports_fail_on_an_unreadable_date_they_do_not_show(spark):
    line = [("1", "A", "MUG", 1, "2024-01-05", 1, 7, "France")]
    schema = "InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, UnitPrice int, CustomerID long, Country string"
    with pytest.raises(Exception, match="2024-01-05"):
        kpis(prepare_lines(spark.createDataFrame(line, schema))).collect()
