"""A quality classifier that needs no hand-made labels.

Simple heuristics each look for one kind of junk or one sign of prose.
Expectation-maximisation over the votes on all documents estimates how often
each of them speaks up on junk and on prose, and gives every pattern of votes
its probability of being prose. These probabilities label a bounded sample, on
which a linear scorer over hashed features is trained; the scorer then judges
every document. It sees classes of characters and repetition, not words, so
that no language and no topic is at a disadvantage.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.store import read_table

SAMPLE = 10_000  # documents, on average at most, that the scorer is trained on
HASHED = 512  # features of the scorer
STEPS = (0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 0.8)  # between which a signal counts as one feature
FEW_WORDS = 20  # below, shares of words say nothing

#: Letter, capital, digit, white space and common sign are classes 1 to 5; other signs 6 to 15.
CHARACTER_CLASSES = np.array(
    [
        1 if b > 127 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if b <= 32 else 5 if chr(b) in ".,;:'\"()-?" else 6 + b % 10
        for b in range(256)
    ],
    np.uint8,
)


def text_signals(text: str) -> tuple[dict[str, float], np.ndarray]:
    """Shares that tell junk from prose, and the counts of three character classes in a row."""
    classes = CHARACTER_CLASSES[np.frombuffer(text.encode(), np.uint8)]
    counts = np.bincount(classes, minlength=16)
    words = text.split()
    n = max(1, len(words))
    signals = {
        "signs": min(1.0, counts[6:].sum() / n),
        "capitals": counts[2] / max(1, counts[1] + counts[2]),
        "echoes": sum(map(operator.eq, words, words[1:])) / n,
        "short": sum(map((4).__gt__, map(len, words))) / n if len(words) >= FEW_WORDS else 0.2,
        "ends": min(1.0, (text.count(". ") + text.count(".\n")) * 10 / n) if len(words) >= FEW_WORDS else 0.2,
    }
    triples = classes[:-2].astype(np.int32) * 256 + classes[1:-1].astype(np.int32) * 16 + classes[2:] if len(classes) > 2 else np.zeros(0, np.int32)
    return signals, np.bincount(triples, minlength=4096)


def votes(signals: dict[str, float]) -> int:
    """One bit for each heuristic that speaks up."""
    heard = (
        signals["signs"] > 0.15,
        signals["capitals"] > 0.4,
        signals["echoes"] > 0.15,
        signals["short"] < 0.15,
        signals["short"] >= 0.2,
        0.3 < signals["ends"] < 1,
    )
    return sum(1 << i for i, yes in enumerate(heard) if yes)


JUNK_HEURISTICS = 4  # the first ones look for junk, the others for prose
MISFIRES = 0.01


def prose_probabilities(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability of prose for each pattern of votes, by expectation-maximisation.

    A text is prose or one of as many kinds of junk as there are heuristics that
    look for junk; given its kind, the heuristics are taken as independent. The
    start trusts every heuristic to find its own kind. The corpus then decides
    how often each speaks up on each kind, except that one that looks for junk
    is taken to misfire on at most ``MISFIRES`` of the prose.
    """
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    heard = (patterns[:, None] >> np.arange(6)) & 1
    junk = heard[:, :JUNK_HEURISTICS] + 0.01
    any_junk = heard[:, :JUNK_HEURISTICS].any(axis=1)
    share = np.column_stack([np.where(any_junk, 0.1, 0.96), junk / junk.sum(axis=1, keepdims=True) * np.where(any_junk, 0.9, 0.04)[:, None]])
    for _ in range(rounds):
        mass = weight[:, None] * share
        speaks = (mass.T @ heard + 0.5) / (mass.sum(axis=0)[:, None] + 1.0)
        speaks[0, :JUNK_HEURISTICS] = np.minimum(speaks[0, :JUNK_HEURISTICS], MISFIRES)
        chance = np.prod(np.where(heard[:, None, :], speaks, 1 - speaks), axis=2) * (mass.sum(axis=0) + 0.5)
        share = chance / chance.sum(axis=1, keepdims=True)
    return dict(zip(patterns.tolist(), share[:, 0].tolist(), strict=True))


def hashed_features(signals: dict[str, float], triples: np.ndarray) -> np.ndarray:
    """Shares of the character triples and one feature for each signal's range, hashed together."""
    slots = (np.arange(4096, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(55)).astype(np.int64)
    features = np.bincount(slots, weights=triples / max(1, triples.sum()), minlength=HASHED) ** 0.5
    for i, value in enumerate(signals.values()):
        features[(i * 8 + int(np.searchsorted(STEPS, value))) * 197 % HASHED] += 1
    return features


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features), features.dtype)])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(x.dtype), -30, 30)))
        curvature = (x * (p * (1 - p) + 1e-6)[:, None].astype(x.dtype)).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curvature, x.T @ (target - p).astype(x.dtype) - ridge * w)
    return w


def train_quality(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the quality scorer for this corpus.

    All documents vote; the scorer is fitted on about ``sample`` of them, drawn
    by a hash of the text, so that copies count once. Without any documents the weights are zero.
    """

    # Texts leave the Arrow batch one at a time, here and in the score.
    @F.arrow_udf("int")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array((votes(text_signals(t.as_py())[0]) for t in texts), pa.int32())

    @F.arrow_udf("array<float>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array((hashed_features(*text_signals(t.as_py())).astype(np.float32) for t in texts), pa.list_(pa.float32()))

    text = F.coalesce("text", F.lit(""))
    counts = {r["votes"]: r["count"] for r in docs.select(vote(text).alias("votes")).groupBy("votes").count().collect()}  # 64 at most
    if not counts:
        return np.zeros(HASHED + 1)
    prose = prose_probabilities(counts)
    share = min(1.0, sample / sum(counts.values()))
    chosen = docs.select(text.alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.dropDuplicates().select(vote("text").alias("votes"), describe("text").alias("features")).toPandas()
    if rows.empty:
        return np.zeros(HASHED + 1)
    return fit_linear(np.stack(rows["features"]), rows["votes"].map(lambda v: prose.get(v, 0.5)).to_numpy())


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is prose; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = (hashed_features(*text_signals(t.as_py())) @ weights[:-1] + weights[-1] for t in texts)
        return pa.array((float(1 / (1 + np.exp(-np.clip(o, -30, 30)))) for o in odds), pa.float64())

    return score(F.coalesce(text, F.lit("")))


def drop_junk(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose quality score is below ``least``; every row is judged by itself."""
    weights = train_quality(docs)
    return docs.filter(quality_score(F.col("text"), weights) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_score(F.col("text"), train_quality(docs)).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= 0.5)
