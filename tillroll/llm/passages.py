"""Removing passages that repeat across documents.

A passage is a run of words that an earlier document already has. Texts are
read as windows of as many words as the shortest passage has, so one may start
and end anywhere, also inside a sentence.

1. Each window has an anchor: the smallest hash among the short word runs inside
   it. Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so far fewer anchors than windows are counted over the corpus.
2. Only windows whose anchor occurs in several documents are counted themselves.
   The document with the smallest doc_id keeps its copy.
3. Elsewhere, the words of all windows known from earlier are removed.

Sentences and lines that a document repeats within itself go too, once a run of
them is as long as a passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.membership import key_filter, probe
from tillroll.llm.store import read_table, stored

WORD = re.compile(r"\S+")
#: A sentence ends behind a full stop or question mark, at a line's end or before a capitalised word.
SENTENCE_END = re.compile(r"(?<=[.?])\s+|\n+|\s+(?=[A-ZÀ-ÖØ-Þ](?![A-ZÀ-ÖØ-Þ!]))")


def _chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from the hash of each."""
    left = (left ^ (left >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right


def over_windows(values: np.ndarray, size: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over each window of ``size`` values, in a logarithmic number of steps."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def word_windows(texts: list[str], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, anchors) of each text's windows of ``size`` words; case and white space do not count."""
    split = [t.lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [w for words in split for w in words]
    hashes = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
    short = max(1, size // 4)
    windows = over_windows(hashes, size, _chained).view(np.int64)
    anchors = over_windows(over_windows(hashes, short, _chained), size - short + 1, np.minimum).view(np.int64)
    start = 0
    for words in split:
        end = start + max(0, len(words) - size + 1)
        yield windows[start:end], anchors[start:end]
        start += len(words)


def known_runs(text: str, windows: np.ndarray, earlier: np.ndarray, first_doc_ids: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(start, end, first_doc_id) of the runs of words that earlier documents have.

    ``windows`` are those of the text, ``earlier`` those that the documents
    ``first_doc_ids`` keep. Where copies of several documents overlap, the first
    one is named.
    """
    if not len(earlier):
        return []
    order = np.argsort(earlier)
    place = order[np.minimum(np.searchsorted(earlier, windows, sorter=order), len(earlier) - 1)]
    hits = np.flatnonzero(earlier[place] == windows)
    if not len(hits):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    groups = np.split(hits, np.flatnonzero(np.diff(hits) > size) + 1)
    return [(words[g[0]][0], words[g[-1] + size - 1][1], int(first_doc_ids[place[g[0]]])) for g in groups]


def own_repeats(text: str, size: int) -> list[tuple[int, int]]:
    """(start, end) of runs of ``size`` words or more in sentences that the text had before."""
    runs, seen = [], set()
    start = first = last = count = 0
    for end, after in [*(m.span() for m in SENTENCE_END.finditer(text)), (len(text), len(text))]:
        words = text[start:end].lower().split()
        sentence = " ".join(words)
        if sentence in seen:
            first, last, count = first if count else start, end, count + len(words)
        elif words:
            if count >= size:
                runs.append((first, last))
            count = 0
            seen.add(sentence)
        start = after
    return [*runs, (first, last)] if count >= size else runs


def joined_runs(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The runs in order, with overlapping ones made one."""
    joined: list[tuple[int, int, int]] = []
    for start, end, source in sorted(runs):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1]), joined[-1][2]
        else:
            joined.append((start, end, source))
    return joined


def _shared(keys: DataFrame) -> DataFrame:
    """(key, first_doc_id) of the keys that several documents have, from (doc_id, keys)."""
    return (
        keys.select("doc_id", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .filter("first_doc_id < last_doc_id")
        .select("key", "first_doc_id")
    )


def _having(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, key, first_doc_id) for each of a document's keys that is shared."""
    single = keys.select("doc_id", F.explode("keys").alias("key"))
    return probe(single, "key", key_filter(shared, "key"), "maybe").filter("maybe").drop("maybe").join(shared, "key")


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text, removed) of the documents that lose a passage.

    ``text`` is what stays; ``removed`` lists (start, end, first_doc_id) with
    offsets in the original text, in code points. Rows without doc_id or text
    neither lose anything nor count as an earlier copy. Rows that share a doc_id
    count as one document.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                texts = batch["text"].iloc[part].tolist()
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                        "keys": [np.unique(a) for _, a in word_windows(texts, min_words)],
                        "repeats_itself": [bool(own_repeats(t, min_words)) for t in texts],
                    }
                )

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = batch.iloc[part]
                found = word_windows(rows["text"].tolist(), min_words)
                keys = [np.unique(w[np.isin(a, known)]) for (w, a), known in zip(found, rows["anchors"], strict=True)]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "keys": keys})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                given, rows = batch.iloc[part], []
                found = word_windows(given["text"].tolist(), min_words)
                columns = (given[c] for c in ("doc_id", "text", "earlier", "first_doc_ids"))
                for (own, _), doc_id, text, earlier, firsts in zip(found, *columns, strict=True):
                    runs = known_runs(text, own, earlier, firsts, min_words)
                    runs = joined_runs([*runs, *((start, end, doc_id) for start, end in own_repeats(text, min_words))])
                    if runs:
                        ends = [0, *[end for _, end, _ in runs]]
                        starts = [*[start for start, _, _ in runs], len(text)]
                        kept = "".join(text[a:b] for a, b in zip(ends, starts, strict=True))
                        rows.append((doc_id, kept, [dict(zip(("start", "end", "first_doc_id"), r, strict=True)) for r in runs]))
                yield pd.DataFrame(rows, columns=["doc_id", "text", "removed"])

    def with_text(found: DataFrame) -> DataFrame:
        return probe(texts, "doc_id", key_filter(found, "doc_id"), "touched").filter("touched").drop("touched").join(found, "doc_id")

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    anchored = stored(texts.mapInPandas(anchors, "doc_id long, keys array<long>, repeats_itself boolean"), "passage-anchors")
    likely = _having(anchored, stored(_shared(anchored), "shared-anchors"))
    likely = stored(likely.groupBy("doc_id").agg(F.collect_set("key").alias("anchors")), "likely-passages")
    read = stored(with_text(likely).mapInPandas(windows, "doc_id long, keys array<long>"), "passage-windows")

    later = _having(read, stored(_shared(read), "shared-windows")).filter("doc_id > first_doc_id")
    later = later.select("doc_id", F.struct("key", "first_doc_id").alias("window"))
    itself = anchored.filter("repeats_itself").select("doc_id", F.lit(None).cast("struct<key:long,first_doc_id:long>").alias("window"))
    known = later.unionByName(itself).groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    known = known.select("doc_id", F.col("windows.key").alias("earlier"), F.col("windows.first_doc_id").alias("first_doc_ids"))
    schema = "doc_id long, text string, removed array<struct<start:long,end:long,first_doc_id:long>>"
    return with_text(stored(known, "repeated-windows")).mapInPandas(cut, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of 50 words or more of an earlier one, without it."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents"))
