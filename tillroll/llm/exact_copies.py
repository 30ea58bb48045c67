"""Exact duplicate removal with a two-pass Bloom filter.

The first pass hashes every text and keeps, in a filter that grows with the
table, the digests that may occur twice. The second pass sends only the rows that
the filter names to the shuffle; all others are unique and pass straight through.

Texts are equal when they are identical after each run of white space
(space, tab to carriage return) becomes one space; a missing text counts as
empty. Any columns beside ``doc_id`` and ``text`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.membership import blocks_for, key_filter, probe
from tillroll.llm.store import read_table, stored

EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with its white space normalised."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def with_repeated(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` and whether their ``digest`` may occur twice in ``keys``, which has one row for each of them."""
    blocks = blocks_for(keys.count())
    return probe(rows, "digest", key_filter(keys, "digest", at_least=2, blocks=blocks), "repeated", blocks)


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id with an equal text. Rows that share
    their doc_id with it are all marked kept; in a group without any doc_id,
    keep_id is null and every row is kept.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    marked = with_repeated(rows, rows)
    single = marked.filter(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    again = marked.filter("repeated").drop("repeated")
    groups = stored(
        again.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "copy-groups",
    )
    several = again.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(several).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Of rows that
    share the smallest doc_id, one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    marked = with_repeated(rows, rows.select("digest"))
    doc_id = F.col("row.doc_id")
    order = F.struct(doc_id.isNull(), doc_id, F.xxhash64("row"))
    first = marked.filter("repeated").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return marked.filter(~F.col("repeated")).select("row.*").unionByName(first.select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of them stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
