"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. A SetSketch keeps, for each of many
hash functions, the smallest value of the set on an exponential scale, cut to
16 bits. Two sketches agree in a register about as often as their sets overlap.

1. Documents with equal sets become one class.
2. Classes that agree in a whole band of registers are neighbours; connected
   neighbours form a neighbourhood, found without looking at pairs.
3. Within a neighbourhood, the likelihood of the registers of two documents
   rules out pairs that are too different. The rest are compared on their full
   sets unless they are connected already. Large neighbourhoods are split into
   blocks, and every pair of blocks is a group of its own.
4. The confirmed links are joined into groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.components import connected_components
from tillroll.llm.membership import key_filter, probe
from tillroll.llm.store import read_table, stored

BANDS, ROWS = 32, 6  # at a similarity of 0.8, one pair in 17,000 shares no band
BASE, RATE, LEVELS = 1.001, 20.0, 65534  # of the registers
MARGIN = 0.15  # five standard errors below the threshold
BLOCK = 256  # documents of a neighbourhood that are compared with another such block

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``words`` words.

    A-Z are lower-cased; words end at ASCII white space. A shorter text is one
    shingle; a text without words, or null, has none.
    """
    split = [(t or "").encode().lower().split() for t in texts]
    lengths = np.array([len(w) for w in split])
    flat = np.empty(lengths.sum(), dtype=object)
    flat[:] = [w for text in split for w in text]
    hashes = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
    rolled = hashes.copy()
    for k in range(1, words):
        rolled[:-k] = _mixed(rolled[:-k]) * _MIX + hashes[k:]
    rolled = _mixed(rolled)
    sets, start = [], 0
    for n in lengths:
        if n >= words:
            sets.append(np.unique(rolled[start : start + n - words + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for k in range(start, start + n):
                whole = _mixed(whole) * _MIX + hashes[k : k + 1]
            sets.append(whole)
        start += n
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers (one row per set, none of them empty)."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.stack([np.minimum.reduceat(flat * f, starts) for f in factors], axis=1)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) * 2.0**-64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LEVELS + 1).astype(np.uint16)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketches), 1))
    for k in range(ROWS):
        keys = _mixed(keys) * _MIX + sketches[:, k::ROWS]
    return _mixed(keys).view(np.int64)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands); equal sets have equal set_a and set_b."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"].iloc[part].tolist(), words)
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [[] for _ in sets]
                if filled:
                    for i, keys in zip(filled, _band_keys(registers([sets[i] for i in filled])), strict=True):
                        bands[i] = keys
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "set_b": [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "bands": bands,
                    }
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, schema)


def likely_similar(sketches: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Pairs (i, j), i < j, whose most likely Jaccard similarity is at least ``least``.

    Given the sizes of two sets, the chances that a register of one is above,
    below or equal to the other's follow from their similarity. The likelihood
    has one peak; it lies at ``least`` or above if the likelihood still rises there.
    """
    n = len(sketches)
    above, equal = np.zeros((n, n), np.int16), np.zeros((n, n), np.int16)
    for column in sketches.T:
        above += column[:, None] > column[None, :]
        equal += column[:, None] == column[None, :]
    below = sketches.shape[1] - above - equal
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    more, fewer = share - share.T * least, share.T - share * least  # what only one of the sets has
    possible = np.triu((more > 0) & (fewer > 0), 1)
    more, fewer = np.where(possible, more, 0.1), np.where(possible, fewer, 0.1)
    step = (BASE - 1) / BASE
    chance_above, chance_below = -np.log(1 - more * step) / np.log(BASE), -np.log(1 - fewer * step) / np.log(BASE)
    slope_above = share.T * step / (1 - more * step) / np.log(BASE)
    slope_below = share * step / (1 - fewer * step) / np.log(BASE)
    rise = (
        equal * (slope_above + slope_below) / (1 - chance_above - chance_below)
        - above * slope_above / chance_above
        - below * slope_below / chance_below
    )
    i, j = np.nonzero(possible & (rise >= 0))
    best_first = np.argsort(-equal[i, j], kind="stable")
    return np.stack([i[best_first], j[best_first]], axis=1)


def confirmed_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between similar sets that connect all of them that links can connect."""
    if len(sets) < 2:
        return []
    pairs = likely_similar(registers(sets), np.array([len(s) for s in sets], float), similarity - MARGIN)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, j in pairs.tolist():
        if find(i) != find(j):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= similarity * (len(sets[i]) + len(sets[j]) - common) - 1e-9:
                root[find(i)] = find(j)
                links.append((i, j))
    return links


def near_copy_links(docs: DataFrame, classes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Confirmed links (a, b) that connect all similar ``classes`` (rep, bands)."""
    buckets = classes.select("rep", F.explode("bands").alias("key"))
    leaders = stored(
        buckets.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("other")).filter("a <> other").select("key", "a"),
        "band-leaders",
    )
    star = buckets.join(leaders, "key").filter("a <> rep").select("a", F.col("rep").alias("b")).distinct()
    near = connected_components(star)
    blocks = stored(
        near.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "neighbourhoods"
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    places = stored(
        near.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("id", "component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")),
        "neighbourhood-blocks",
    )
    texts = probe(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", key_filter(near, "id"), "near").filter("near").drop("near")
    grouped = places.join(texts, F.col("id") == F.col("doc_id")).select("component", "first", "second", "id", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [s for part in text_slices(group["text"]) for s in shingle_sets(group["text"].iloc[part].tolist(), words)]
        filled = [i for i, s in enumerate(sets) if len(s)]
        ids = group["id"].to_numpy()[filled]
        links = confirmed_links([sets[i] for i in filled], similarity)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return grouped.groupBy("component", "first", "second").applyInPandas(compare, "a long, b long")


def find_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; a component is all that links connect, named by its
    smallest doc_id, and that document is kept. Empty texts are linked with
    nothing. Rows that share a doc_id count as one document. Rows without doc_id
    get no component and are kept.
    """
    sketches = stored(sketch_documents(docs, words), "sketches")
    classes = stored(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")),
        "shingle-classes",
    )
    links = near_copy_links(docs, classes, words, similarity)
    # Copies of one set are linked too: this matters where rows share a doc_id.
    groups = connected_components(links).select(F.col("id").alias("rep"), "component")
    named = stored(
        classes.join(groups, "rep", "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component")),
        "class-components",
    )
    return (
        sketches.drop("bands")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    Only documents that may have to go are shuffled.
    """
    gone = stored(find_near_copies(docs, words, similarity).filter("NOT kept").select("doc_id").distinct(), "near-copies")
    marked = probe(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long")), "doc_id", key_filter(gone, "doc_id"), "maybe")
    checked = marked.filter("maybe").join(gone, "doc_id", "left_anti")
    return marked.filter("NOT maybe").select("row.*").unionByName(checked.select("row.*"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    return find_near_copies(read_table(spark, tables_dir, "documents"), words=4, similarity=0.8)
