"""Toxicity scores that see through disguised words.

A writer who hides an insult behind digits, signs, gaps or stretched letters is
treated as a noisy channel. Every such word becomes a lattice of the letters it
may stand for; the Viterbi path through it under a character model of the whole
corpus is the most likely original. In a run of single characters, a word may
also end after any of them; there, common words help to find the borders. Words
and restored words are then scored by how often they appear in texts that are
labelled toxic.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.broadcasts import to_workers
from tillroll.llm.membership import blocks_for, key_filter, probe
from tillroll.llm.store import read_table, stored

BUCKETS = 1 << 18  # of hashed words
STEMS = (5, 7)  # word beginnings that are features of their own
PRIOR = 12.0  # documents' worth of trust in the average before a word counts
KNOWN_WORDS = 300_000  # that a worker remembers before it starts afresh
COMMON = 4_000  # a word is common if more than one in so many documents has it
RARE_WORD = 5.0  # cost of a word that is not common, besides its letters

#: Letters that a sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
EDGES = ".,;:!?%&*#\"'()[]{}<>|$-_/\\"
#: Three or more single characters with blanks between them, each with or without signs around it.
SPACED = re.compile(r"(?<!\S)(?=\S)[^\w\s]*+\w?+[^\w\s]*+(?:\s++(?=\S)[^\w\s]*+\w?+[^\w\s]*+(?!\S)){2,}")
#: Three or more single characters with signs between them.
DOTTED = re.compile(r"[^\W_](?:[\W_]+[^\W_]){2,}")
STRETCHED = re.compile(r"(.)\1\1")


def letter_pairs(text: str) -> np.ndarray:
    """How often each pair of Latin-1 letters stands together; 0 is any word border."""
    codes = np.frombuffer(text.lower().encode("latin-1", "replace"), np.uint8)
    letters = np.where((codes >= 0xDF) | ((codes >= 97) & (codes <= 122)), codes, 0).astype(np.int32)
    return np.bincount(letters[:-1] * 256 + letters[1:], minlength=65536)


def letters_behind(sign: str) -> str:
    """The letters that a character may stand for; none if it is mere decoration."""
    return sign if sign.isalpha() and ord(sign) < 256 else DISGUISES.get(sign, "")


def _spelled(path: tuple | None) -> str:
    """Text of a path, which is a pair of the path before and the text added."""
    parts = []
    while path:
        path, part = path
        parts.append(part)
    return "".join(reversed(parts))


def restore_word(word: str, pair_cost: np.ndarray) -> str:
    """The most likely letters behind a disguised word.

    Signs stand for letters or for nothing; a stretched letter stands for one or
    two of it. ``pair_cost`` is the negative log probability of a letter (second
    index) after another.
    """
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for sign, run in groupby(word):
        n = len(list(run))
        options = letters_behind(sign)
        if not options:
            continue
        longer: dict[int, tuple[float, tuple | None]] = {}
        for last, (cost, path) in paths.items():
            for letter in options:
                code = ord(letter)
                once = cost + pair_cost[last, code]
                for times in (1, 2)[: min(n, 2)]:
                    total = once + (times - 1) * pair_cost[code, code]
                    if code not in longer or total < longer[code][0]:
                        longer[code] = total, (path, letter * times)
        paths = longer
    return _spelled(min(((cost + pair_cost[last, 0], path) for last, (cost, path) in paths.items()), key=itemgetter(0))[1])


def restore_words(run: str, pair_cost: np.ndarray, common: dict[str, float]) -> list[str]:
    """The most likely words behind a run of single characters.

    Any two characters may have a word border between them. A word costs what
    ``common`` says (see ``common_words``) or, if it is not in there, what its
    letters cost.
    """
    steps: list[list[tuple[int, str]]] = []  # from each place: (next place, letters that lead there)
    for sign, same in groupby(c for c in run if not c.isspace()):
        options, n = letters_behind(sign), len(list(same))
        if options and n > 1:
            at = len(steps)
            steps += [[(at + 1, options), (at + 2, options)], [(at + 2, options)]]
        elif options:
            steps.append([(len(steps) + 1, options)])
    # Of each place, the best path by its last letter; 0 is a word border.
    best: list[dict[int, tuple[float, tuple | None]]] = [{} for _ in range(len(steps) + 1)]
    best[0][0] = 0.0, None

    def offer(place: int, last: int, cost: float, path: tuple) -> None:
        if cost < best[place].get(last, (np.inf,))[0]:
            best[place][last] = cost, path

    for place, paths in enumerate(best):
        for last, (cost, path) in list(paths.items()):
            if last:
                offer(place, 0, cost + pair_cost[last, 0], (path, " "))
        if place == len(steps):
            break
        for last, (cost, path) in paths.items():
            for after, options in steps[place]:
                for letter in options:
                    offer(after, ord(letter), cost + pair_cost[last, ord(letter)] + (0 if last else RARE_WORD), (path, letter))
        cost, path = paths[0]
        begun = [(place, "")]
        while begun:
            at, start = begun.pop()
            for after, options in steps[at] if at < len(steps) else []:
                for word in (start + letter for letter in options):
                    if word in common:
                        offer(after, 0, cost + common[word], (path, word + " "))
                        begun.append((after, word))
    return _spelled(best[-1][0][1]).split()


class WordReader:
    """Turns texts into hashed features; remembers the words it has read."""

    def __init__(self, pair_cost: np.ndarray, common: dict[str, float], weights: np.ndarray | None = None):
        self.pair_cost, self.common, self.weights = pair_cost, common, weights
        self.known: dict[str, object] = {}

    def _features(self, word: str) -> tuple[int, ...]:
        from xxhash import xxh3_64_intdigest

        plain = word.strip(EDGES)
        readings = {plain}
        if any(map(str.isalpha, word)) and (not plain.isalpha() or STRETCHED.search(plain)):
            readings |= {restore_word(plain, self.pair_cost), restore_word(word, self.pair_cost)}
            if DOTTED.fullmatch(plain):
                readings.update(restore_words(plain, self.pair_cost, self.common))
        readings |= {r[:n] + "~" for r in readings for n in STEMS if len(r) > n}
        return tuple({xxh3_64_intdigest(r) % BUCKETS for r in readings if r})

    def _values(self, text: str) -> Iterator:
        text = text.lower()
        words = set(text.split())
        for run in SPACED.findall(text):
            words.add("".join(filter(str.isalnum, run)))  # also in scripts that the character model lacks
            words.update(restore_words(run, self.pair_cost, self.common))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        for word in words:
            value = known.get(word)
            if value is None:
                value = self._features(word)
                if self.weights is not None:
                    value = max((float(self.weights[f]) for f in value), default=0.0)
                known[word] = value
            yield value

    def features(self, text: str) -> list[int]:
        """Distinct hashed words, restored words and stems of a text."""
        return list({f for word in self._values(text) for f in word})

    def strongest(self, text: str) -> list[float]:
        """The three largest word weights of a text."""
        return (sorted(self._values(text), reverse=True) + [0.0] * 3)[:3]


def packed_words(words: list[int]) -> bytes:
    """Distinct hashed words in less than half the space: the gaps between them in order, compressed byte by byte."""
    gaps = np.diff(np.sort(np.array(words, "<u4")), prepend=np.uint32(0))
    return zlib.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked_words(packed: bytes) -> np.ndarray:
    """The hashed words behind ``packed_words``, in order."""
    gaps = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u4").ravel(), dtype=np.int64)


def corpus_pair_cost(docs: DataFrame) -> np.ndarray:
    """Character model: cost of each letter after another, counted over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.zeros(65536, np.int64)
            for part in text_slices(batch["text"]):
                total += letter_pairs(" ".join(batch["text"].iloc[part]))
            pairs = np.flatnonzero(total)
            yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    counted = docs.select("text").filter("text <> ''").mapInPandas(count, "pair long, n long")
    counts = np.full(65536, 0.1)
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # 65,536 pairs at most
        counts[row["pair"]] += row["n"]
    counts = counts.reshape(256, 256)
    return -np.log(counts / counts.sum(axis=1, keepdims=True))


def common_words(texts: DataFrame) -> dict[str, float]:
    """Cost of each common word of ``texts``: its negative log share. Their beginnings are there too, at infinite cost."""
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).filter("word <> ''")
    least = 1 + texts.count() / COMMON
    # A document has a few hundred words, so there are about a million common ones at the very most.
    rows = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least).collect()
    total = sum(r["n"] for r in rows)
    costs = {r["word"][:n]: np.inf for r in rows for n in range(1, len(r["word"]))}
    return costs | {r["word"]: float(np.log(total / r["n"])) for r in rows}


def word_weights(toxic: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Log odds that a document with a word is toxic, against the average document."""
    chance = (toxic + PRIOR * share) / (total + PRIOR)
    return np.log(chance / (1 - chance)) - np.log(share / (1 - share))


def fit_strongest(rows: DataFrame, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression of ``toxic`` on the three values of ``strongest``; the last one is the constant.

    Newton's method: in each round, Spark sums the gradient and the curvature over all rows.
    """
    x = [*(F.col("strongest")[i] for i in range(3)), F.lit(1.0)]
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    w = np.zeros(4)
    for _ in range(rounds):
        odds = reduce(operator.add, (value * float(weight) for value, weight in zip(x, w, strict=True)))
        chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))
        known = rows.select("toxic", "strongest", chance.alias("chance"))
        error, spread = F.col("toxic") - F.col("chance"), F.col("chance") * (1 - F.col("chance")) + 1e-6
        sums = known.agg(*[F.sum(v * error) for v in x], *[F.sum(x[i] * x[j] * spread) for i, j in pairs]).first()
        if sums[0] is None:
            break
        curvature = ridge * np.eye(4)
        for (i, j), value in zip(pairs, sums[4:], strict=True):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        step = np.linalg.solve(curvature, np.array(sums[:4], float) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[WordReader, np.ndarray]:
    """Word reader and linear weights, from ``labels`` (doc_id, toxic) and the texts they belong to.

    The character model and the common words cover all documents; the scorer learns
    from every labelled one. Labels without doc_id or value are ignored; of
    several for one document the highest counts.
    """
    texts = docs.filter("text IS NOT NULL")
    common = common_words(texts)
    reader = WordReader(corpus_pair_cost(docs), common)
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: packed_words(reader.features(t)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, total = np.zeros(BUCKETS), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for label, packed in zip(batch["toxic"], batch["words"], strict=True):
                words = unpacked_words(packed)
                toxic[words] += label
                total[words] += 1
        met = np.flatnonzero(total)
        yield pd.DataFrame({"word": met, "toxic": toxic[met], "n": total[met]})

    # A small filter passes nearly only the labelled texts; their words are hashed before the exact join, which so moves no text.
    key = F.col("doc_id").cast("string").alias("key")  # ids of different types hash alike
    blocks = blocks_for(labels.count())
    likely = probe(texts.select("doc_id", "text", key), "key", key_filter(labels.select(key), "key", blocks=blocks), "labelled", blocks).filter("labelled")
    read = stored(likely.select("doc_id", features("text").alias("words")).join(labels, "doc_id").select("toxic", "words"), "toxic-words")
    counts = read.mapInPandas(count, "word int, toxic double, n long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    size = read.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    average = ((size["toxic"] or 0) + 0.5) / (size["n"] + 1)
    toxic, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    found = counts.toPandas()  # one row for each of the BUCKETS at most
    toxic[found["word"]], total[found["word"]] = found["toxic"], found["n"]

    @F.pandas_udf("array<double>")
    def strongest(words: pd.Series, labels: pd.Series) -> pd.Series:
        # A document's own label must not speak for its words.
        known = zip(map(unpacked_words, words), labels, strict=True)
        found = (np.sort(word_weights(toxic[w] - y, total[w] - 1, average))[::-1][:3] for w, y in known)
        return pd.Series([[*np.maximum(f, 0), *[0.0] * (3 - len(f))] for f in found])

    weights = fit_strongest(stored(read.select("toxic", strongest("words", "toxic").alias("strongest")), "toxic-strongest"))
    return WordReader(reader.pair_cost, common, np.maximum(word_weights(toxic, total, average), 0).astype(np.float32)), weights


def toxicity_score(text: Column, reader: Broadcast, weights: np.ndarray) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        strongest = np.array([reader.value.strongest(t) for t in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(strongest @ weights[:-1] + weights[-1], -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out of the training, for measuring it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    reader, weights = train_toxicity(docs.filter(~held_out), read_table(spark, tables_dir, "labels").filter(~held_out))
    score = toxicity_score(F.col("text"), to_workers(spark, reader), weights)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
