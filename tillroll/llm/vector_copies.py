"""Near-duplicate vectors by dual traversal of cover trees.

A cover tree covers points with balls, level by level, each level with half the
radius of the one above. Two balls whose centres are further apart than their
radii and the wanted distance allow hold no pair that matters, so both can be
left out at once. What remains are exactly the pairs within the threshold.

The top level is built by Spark: large groups of vectors are dealt into balls
around common pivots, and only pairs of balls that can hold a match become
tasks. Each task builds the lower levels of its two balls and traverses them
together. Identical vectors are one point with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.store import read_table, stored

BLOCK = 2048  # vectors in one ball, on average at most
PIVOTS = 64
PIVOT_SAMPLE = 2048  # vectors that the pivots are chosen from; they only steer the pruning
LEAF = 256  # points that are compared directly
SLACK = 1e-9  # for rounding, when pruning


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Pivots so ordered that each is the furthest from all before it."""
    chosen = vectors[:1]
    nearest = np.linalg.norm(vectors - chosen[0], axis=1) if len(vectors) else np.zeros(0)
    while len(chosen) < min(count, len(vectors)) and nearest.max() > 0:
        furthest = vectors[nearest.argmax()]
        chosen = np.vstack([chosen, furthest])
        nearest = np.minimum(nearest, np.linalg.norm(vectors - furthest, axis=1))
    return chosen


class Ball:
    """A node of a cover tree: points within ``radius`` of a centre."""

    def __init__(self, points: np.ndarray, members: np.ndarray, centre: int):
        self.members, self.centre = members, centre
        self.radius = float(np.sqrt(np.maximum(2 - 2 * points[members] @ points[centre], 0).max()))
        self._parts: list[Ball] | None = None

    def parts(self, points: np.ndarray) -> list[Ball]:
        """Balls of half the radius that cover the members, built when first needed."""
        if self._parts is None:
            self._parts, left = [], self.members
            least = 1 - (self.radius / 2) ** 2 / 2
            while len(left):
                near = points[left] @ points[left[0]] >= least
                near[0] = True
                self._parts.append(Ball(points, left[near], left[0]))
                left = left[~near]
        return self._parts


def matching_pairs(points: np.ndarray, first: np.ndarray, second: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs, one from each set, whose cosine is at least ``cosine``; within one set, each pair once.

    ``points`` are unit vectors. Pairs come in arrays of bounded size.
    """
    if not len(first) or not len(second):
        return
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    same = first is second

    def compare(i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(j), LEAF * 4):
            part = j[start : start + LEAF * 4]
            a, b = np.nonzero(points[i] @ points[part].T >= cosine)
            yield i[a], part[b]

    root = Ball(points, first, first[0])
    todo = [(root, root if same else Ball(points, second, second[0]))]
    while todo:
        a, b = todo.pop()
        if a is b and len(a.members) <= LEAF or len(a.members) == 1 or a.radius < reach / 4:
            for start in range(0, len(a.members), LEAF):
                for i, j in compare(a.members[start : start + LEAF], b.members):
                    yield (i[i < j], j[i < j]) if a is b else (i, j)
            continue
        left, right = a.parts(points), b.parts(points)
        centres, radii = points[[x.centre for x in right]], np.array([x.radius for x in right])
        small = np.array([len(x.members) <= LEAF for x in right])
        for n, ball in enumerate(left):
            gaps = np.sqrt(np.maximum(2 - 2 * centres @ points[ball.centre], 0))
            near = gaps <= ball.radius + radii + reach
            if a is b:
                near[:n] = False  # seen from the other side
                if near[n]:
                    near[n] = False
                    if len(ball.members) > 1:
                        todo.append((ball, ball))
            if len(ball.members) <= LEAF and (near & small).any():
                yield from compare(ball.members, np.concatenate([right[k].members for k in np.flatnonzero(near & small)]))
                near &= ~small
            todo += [(ball, right[k]) for k in np.flatnonzero(near)]


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give all that the pairs connect the smallest of their labels."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _place(points: DataFrame, sizes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with the ball whose pivot is nearest, and the distance to it."""

    @F.pandas_udf("struct<ball:int,gap:double>")
    def nearest(vectors: pd.Series, balls: pd.Series) -> pd.DataFrame:
        found = []
        for vector, count in zip(vectors, balls, strict=True):
            gaps = np.linalg.norm(pivots[:count] - vector, axis=1) if len(vector) == pivots.shape[1] else np.full(1, 2.0)
            found.append((int(gaps.argmin()), float(gaps.min())))
        return pd.DataFrame(found, columns=["ball", "gap"])

    return points.join(sizes, ["label", "dims"]).withColumn("near", nearest("vector", "balls")).select(*points.columns, "near.*")


def vector_links(points: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) from ``points`` (label, dims, id, n, vector).

    ``links`` adds up the counts ``n`` of the points that match, over one pair of
    balls; ``root`` is a point connected to ``id``, and together the roots connect
    all that the links connect.
    """
    spark = points.sparkSession
    sample = points.select("dims", "vector", F.xxhash64("id").alias("draw")).orderBy("draw").limit(PIVOT_SAMPLE).toPandas()
    common = sample["dims"].mode()
    pivots = spread_out(np.stack(sample["vector"][sample["dims"] == common[0]]), PIVOTS) if len(common) else np.zeros((1, 1))
    share = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    sizes = stored(points.groupBy("label", "dims").agg(share.alias("balls")), "vector-groups")
    placed = stored(_place(points, sizes, pivots), "vector-balls")
    # A ball that still holds too many is dealt into parts around the same pivot.
    balls = stored(placed.groupBy("label", "dims", "ball").agg(F.max("gap").alias("radius"), share.alias("parts")), "balls")
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    nodes = balls.select("label", "dims", "ball", "radius", part)
    others = nodes.select("label", "dims", *[F.col(c).alias(f"other_{c}") for c in ("ball", "radius", "part")])
    gaps = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    apart = spark.createDataFrame([(i, j, float(gaps[i, j])) for i in range(len(gaps)) for j in range(len(gaps))], "ball int, other_ball int, apart double")
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    pairs = stored(
        nodes.join(others, ["label", "dims"])
        .filter("struct(ball, part) <= struct(other_ball, other_part)")
        .join(F.broadcast(apart), ["ball", "other_ball"])  # one row per pair of pivots
        .filter(F.col("apart") <= F.col("radius") + F.col("other_radius") + reach)
        .select("label", "dims", "ball", "part", "other_ball", "other_part"),
        "ball-pairs",
    )
    dealt = placed.join(balls.drop("radius"), ["label", "dims", "ball"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    )
    node = ["label", "dims", "ball", "part"]
    pair = [*node, "other_ball", "other_part"]
    first = dealt.join(pairs, node).select(*pair, "id", "n", "vector", F.lit(0).alias("side"))
    ours = dealt.withColumnsRenamed({"ball": "other_ball", "part": "other_part"})
    second = (
        ours.join(pairs.filter("ball <> other_ball OR part <> other_part"), ["label", "dims", "other_ball", "other_part"])
        .select(*pair, "id", "n", "vector", F.lit(1).alias("side"))
    )

    def traverse(rows: pd.DataFrame) -> pd.DataFrame:
        points, n, ids = np.stack(rows["vector"]), rows["n"].to_numpy(), rows["id"].to_numpy()
        a = np.flatnonzero(rows["side"] == 0)
        b = np.flatnonzero(rows["side"] == 1)
        links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
        inside = (rows["ball"].iloc[0], rows["part"].iloc[0]) == (rows["other_ball"].iloc[0], rows["other_part"].iloc[0])
        for i, j in matching_pairs(points, a, a if inside else b, cosine):
            np.add.at(links, i, n[j])
            np.add.at(links, j, n[i])
            labels = merge_labels(labels, i, j)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[labels[linked]]})

    return first.unionByName(second).groupBy(*pair).applyInPandas(traverse, "id long, links long, root long")


def find_near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. ``component_id`` is the smallest vec_id that
    links lead to. Vectors that are null, zero or hold nulls, NaN or infinity, and
    those without a label or vec_id, are linked with nothing. Vectors of different
    length are never linked. Repeated rows are vectors of their own. Columns other than
    vec_id, label and embedding are not read; an empty table gives no rows.
    """
    text = F.concat_ws(",", F.transform("embedding", lambda x: x.cast("string")))
    usable = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # A power of two near the largest entry: dividing by it is exact, and squares neither vanish nor overflow.
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    rows = stored(
        vectors.select(
            F.col("vec_id").cast("long"),
            "label",
            F.col("embedding").cast("array<double>"),
            F.when(usable, F.pow(F.lit(2.0), F.floor(F.log2(largest)))).alias("scale"),
            F.when(usable, F.unhex(F.sha2(text, 256))).alias("digest"),
        ),
        "vectors",
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x / F.col("scale"), F.lit(2.0))))
    points = stored(
        rows.filter("digest IS NOT NULL")
        .groupBy("label", "digest")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.first(F.struct("embedding", "scale", norm.alias("norm"))).alias("raw"))
        .select(
            "label",
            "digest",
            "id",
            "n",
            F.size("raw.embedding").alias("dims"),
            F.transform("raw.embedding", lambda x: x / F.col("raw.scale") / F.col("raw.norm")).alias("vector"),
        ),
        "distinct-vectors",
    )
    links = stored(vector_links(points.drop("digest"), cosine), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(
        points.select("label", "digest", "id", "n").join(counts, "id", "left").join(groups, "id", "left").select(
            "label", "digest", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ),
        "vector-components",
    )
    return (
        rows.select("vec_id", "label", "digest")
        .join(found, ["label", "digest"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return find_near_vectors(read_table(spark, tables_dir, "embeddings"))
