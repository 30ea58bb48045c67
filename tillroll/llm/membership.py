"""Bloom filters as DataFrames.

A filter is a table of 4 KiB bitmaps, one per block. A key falls into one
block and sets ``PROBES`` bits there. The table has at most ``blocks`` rows, so
broadcasting it has a fixed bound (16 MiB by default). A fuller filter passes
more keys; it never loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # bits that bitmap_construct_agg keeps in one bitmap
BLOCKS = 4096
PROBES = 3
BROADCAST_BLOCKS = 65536
BITS_FOR_A_KEY = 16


def blocks_for(keys: int) -> int:
    """Blocks with which fewer than one in a hundred keys passes wrongly."""
    return max(1, -(-keys * BITS_FOR_A_KEY // BLOCK_BITS))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def key_filter(keys: DataFrame, column: str, at_least: int = 1, blocks: int = BLOCKS) -> DataFrame:
    """Filter (block, bitmap) of the keys that occur in ``at_least`` rows of ``keys``.

    Rows are counted per bit before any bit is set, so a key that fills a third
    of the table shrinks to one count per task before the shuffle.
    """
    key = F.col(column)
    counts = (
        keys.select(_block(key, blocks).alias("block"), F.explode(F.array(*_bits(key))).alias("bit"))
        .groupBy("block", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= at_least)
    )
    return counts.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def probe(df: DataFrame, column: str, filter_table: DataFrame, result: str, blocks: int = BLOCKS) -> DataFrame:
    """``df`` with a boolean column ``result``: false only if the filter lacks the key."""
    key = F.col(column)
    bitmaps = filter_table.select(F.col("block").alias("_block"), F.col("bitmap").alias("_bitmap"))
    bitmaps = F.broadcast(bitmaps) if blocks <= BROADCAST_BLOCKS else bitmaps
    hits = [
        F.getbit(F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long"), bit % 8) == 1
        for bit in _bits(key)
    ]
    found = F.coalesce(hits[0] & hits[1] & hits[2], F.lit(False))
    return df.join(bitmaps, _block(key, blocks) == F.col("_block"), "left").withColumn(result, found).drop("_block", "_bitmap")
