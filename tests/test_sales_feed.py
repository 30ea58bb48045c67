"""The sales feed: parsing by header, the batch load, and the streaming loads with restarts."""

import os

import pytest
from tillroll.sources.lines import numbered_lines
from tillroll.sources.sinks import append_path, replace_path

# Made-up sales files for the tests.
EDGE_SALES = """date,product_id,quantity,revenue
2024-03-01,1,2,10.00
2024-03-01,1,2,10.00
2024-03-02,2,,20.00
2024-03-02,3,5,
,4,1,999.00
not-a-date,5,1,7.50
2024-03-03,,1,50.00
N/A,2,1,100.00
"""

OTHER_ORDER = """product_id,date,revenue,quantity
7,2024-02-28,12.5,6.0
7,2024-02-29,1.25,1

8,2024-02-30,3.000,2
9,2024-03-01,4
"""


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)


def _split(text, at):
    lines = text.strip("\n").split("\n")
    return "\n".join(lines[: at + 1]) + "\n", "\n".join([lines[0]] + lines[at + 1 :]) + "\n"


def test_sinks_replace_and_append(spark, scratch_dir):
    df = spark.range(5)
    replace_path(df, f"{scratch_dir}/r")
    assert replace_path(df, f"{scratch_dir}/r").count() == 5
    append_path(df, f"{scratch_dir}/a")
    assert append_path(df, f"{scratch_dir}/a").count() == 10


def _files(n):
    files = {}
    for i in range(n):
        body = "\n".join(f"2024-01-{1 + (i + j) % 28:02d},{100 + (i * j) % 7},{j % 4},{(i + 1) * j}.25" for j in range(1, 30))
        header = "date,product_id,quantity,revenue" if i % 3 else "quantity,revenue,date,product_id"
        if i % 3 == 0:
            body = "\n".join(
                ",".join([f.split(",")[2], f.split(",")[3], f.split(",")[0], f.split(",")[1]]) for f in body.split("\n")
            )
        files[f"sales_2024-01-{i + 1:02d}_000_{i:05d}.csv"] = header + "\n" + body + "\n"
    return files


def test_files_in_many_splits_keep_their_line_numbers(spark, scratch_dir):
    # Made-up lines: some blank, some ending in a carriage return, some with Latin-1 bytes.
    texts = {
        "long.csv": [b"line %d caf\xe9" % i if i % 7 else b"" for i in range(1, 2000)],
        "0012": [b"only one"],
    }
    os.makedirs(f"{scratch_dir}/in")
    for name, lines in texts.items():
        with open(f"{scratch_dir}/in/{name}", "wb") as out:
            out.write(b"".join(line + (b"\r\n" if i % 3 else b"\n") for i, line in enumerate(lines)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(f"{scratch_dir}/in").rdd.getNumPartitions() > 10
        got = numbered_lines(spark, f"{scratch_dir}/in").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    assert sorted((r["file_name"], r["line_no"], bytes(r["content"])) for r in got) == sorted(expected)
