"""Upload validation and loading against a plain-Python CSV reading of the same bytes."""

import csv
import io
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tests.fixtures import EDGE_CSV
from tillroll.functions.nulls import NULL_TOKENS
from tillroll.sources import uploads as up
from tillroll.sources.tables import INVOICE_COLUMNS, read_upload_lines, table_path

SCHEMA = "upload_id bigint, line_no bigint, content binary"


def _upload(uid, text):
    return [(uid, i + 1, line.encode("latin-1")) for i, line in enumerate(text.split("\n"))]


def _made_up_uploads():
    # All uploads below are made up for the tests.
    good = EDGE_CSV.strip()
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for row in csv.reader(io.StringIO(good)):
        writer.writerow([row[i] for i in (7, 6, 0, 4, 1, 2, 3, 5)])
    reordered = out.getvalue().strip()
    lower = good.replace("Country", "country", 1)
    no_stock = "InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\nX1,MUG,1,1/1/2024 9:00,1.00,1,France"
    extra = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Channel\n"
        "B1,S1,MUG,1,1/1/2024 9:00,1.00,1,France,web\n"
        "B1,S1,MUG,1,1/1/2024 9:00,1.0,1,France,shop\n"
        "B1,S1,MUG,1,1/1/2024 9:00,1.00,1,France,web\n"
        "B2,S1,MUG,6.0,1/1/2024 9:00:00,1.5,2,N/A\n"
        "\n"
        "B3,S1,MUG,1,1/1/2024 9:00,1.00,3"
    )
    too_long = good + "\nA99,S1,MUG,1,1/1/2024 9:00,1.00,1,France,surplus"
    bad_date = good + "\nA98,S1,MUG,1,2024-01-01,1.00,1,France\nA97,S1,MUG,1,junk,1.00,,France"
    guest_bad_date = good + "\nA97,S1,MUG,1,junk,1.00,,France"
    rows = []
    for uid, text in enumerate([good, reordered, lower, no_stock, extra, too_long, bad_date, guest_bad_date], 1):
        rows += _upload(uid, text)
    return rows


def _brute_force(rows):
    """Status and prepared lines per upload, read with Python's csv module."""
    by_upload = {}
    for uid, line_no, content in sorted(rows):
        by_upload.setdefault(uid, []).append(content.decode("latin-1"))
    status, prepared = {}, []
    for uid, lines in by_upload.items():
        header = next(csv.reader([lines[0]]))
        data = [next(csv.reader([l])) for l in lines[1:] if l != ""]
        missing = [c for c in INVOICE_COLUMNS if c not in header]

        def value(rec, name):
            v = rec[header.index(name)] if name in header and header.index(name) < len(rec) else None
            return None if v is None or v in NULL_TOKENS else v

        def parse_time(t):
            import datetime
            import re

            m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?", t or "")
            if t is None:
                return True
            try:
                return m and datetime.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]), int(m[6] or 0))
            except ValueError:
                return False

        if any(len(rec) > len(header) for rec in data):
            s = "unreadable"
        elif missing:
            s = "missing_columns"
        elif any(value(r, "CustomerID") is not None and not parse_time(value(r, "InvoiceDate")) for r in data):
            s = "bad_date"
        else:
            s = "ok"
        status[uid] = (s, missing, len(data))
        if s == "ok":
            seen = set()
            for rec in data:
                typed = (
                    value(rec, "InvoiceNo"), value(rec, "StockCode"), value(rec, "Description"),
                    int(Decimal(value(rec, "Quantity"))) if value(rec, "Quantity") else None,
                    value(rec, "InvoiceDate"),
                    Decimal(value(rec, "UnitPrice")) if value(rec, "UnitPrice") else None,
                    int(Decimal(value(rec, "CustomerID"))) if value(rec, "CustomerID") else None,
                    value(rec, "Country"),
                    tuple((h, value(rec, h)) for h in header if h not in INVOICE_COLUMNS),
                )
                if typed[6] is None or typed in seen:
                    continue
                seen.add(typed)
                prepared.append((uid,) + typed[:8])
    return status, prepared


def _check(spark, uploads_df):
    rows = [tuple(r) for r in uploads_df.collect()]
    rows = [(a, b, bytes(c)) for a, b, c in rows]
    status, prepared = _brute_force(rows)
    got = {r["upload_id"]: (r["status"], list(r["missing_columns"]), r["data_lines"]) for r in up.upload_validation(uploads_df).collect()}
    assert got == status
    loaded = up.prepare_uploads(uploads_df).collect()
    key = lambda t: tuple((x is None, str(x)) for x in t)
    got_rows = sorted(
        [(r["upload_id"], r["InvoiceNo"], r["StockCode"], r["Description"], r["Quantity"], r["UnitPrice"], r["CustomerID"], r["Country"]) for r in loaded],
        key=key,
    )
    want = sorted([(p[0], p[1], p[2], p[3], p[4], p[6], p[7], p[8]) for p in prepared], key=key)
    assert got_rows == want
    for r in loaded:
        assert r["TotalPrice"] == (None if r["UnitPrice"] is None or r["Quantity"] is None else r["UnitPrice"] * r["Quantity"])


def test_made_up_uploads(spark):
    df = spark.createDataFrame(_made_up_uploads(), SCHEMA)
    statuses = {r["upload_id"]: r["status"] for r in up.upload_validation(df).collect()}
    assert statuses == {1: "ok", 2: "ok", 3: "missing_columns", 4: "missing_columns", 5: "ok", 6: "unreadable", 7: "bad_date", 8: "ok"}
    assert {r["upload_id"]: r["missing_columns"] for r in up.missing_columns(df).collect()}[3] == ["Country"]
    _check(spark, df)
    # the edge upload and its reordered copy load the same lines
    loaded = up.prepare_uploads(df).collect()
    one = sorted(tuple(r)[1:] for r in loaded if r["upload_id"] == 1)
    two = sorted(tuple(r)[1:] for r in loaded if r["upload_id"] == 2)
    assert one == two and len(one) == 13
    extra = sorted((r["InvoiceNo"], r["Quantity"], r["Country"]) for r in loaded if r["upload_id"] == 5)
    assert extra == [("B1", 1, "France"), ("B1", 1, "France"), ("B2", 6, None), ("B3", 1, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shop_uploads(spark, scale):
    _check(spark, read_upload_lines(spark, table_path(data_dir(scale), "upload_lines")))


def test_scan_keeps_every_readable_line(spark):
    df = spark.createDataFrame(_made_up_uploads(), SCHEMA)
    scanned = up.scan_transactions(df)
    counts = {r["upload_id"]: r["count"] for r in scanned.groupBy("upload_id").count().collect()}
    lines = {r["upload_id"]: r["data_lines"] for r in up.upload_validation(df).collect() if r["status"] != "unreadable"}
    assert counts == lines
    no_stock = scanned.where("upload_id = 4").first()
    assert no_stock["StockCode"] is None and no_stock["Quantity"] == 1
