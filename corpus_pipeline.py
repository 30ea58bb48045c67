"""From raw documents to training tokens, in five stages.

Junk goes first, as it is cheapest to find. Exact and near copies go next, so
that the mix of sources is not distorted by them. What the mix holds is then
encoded. Every stage works on all documents that its predecessor kept, and its
result is stored before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_pairs import encode_documents, load_vocabulary
from tillroll.llm.exact_copies import drop_exact_copies
from tillroll.llm.near_copies import drop_near_copies
from tillroll.llm.quality import drop_junk
from tillroll.llm.source_mix import mix_sources, source_rates
from tillroll.llm.store import read_table, stored


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not take for junk."""
    return drop_junk(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that sources are more even, in random order."""
    return mix_sources(docs, source_rates(docs), number=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document instead of its text, and whether they decode to it."""
    return encode_documents(docs, load_vocabulary(spark)).drop("text")


STAGES = [
    ("quality", keep_prose),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
