"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b); a component is named by its smallest id.

    Each round maps every node to the smallest id among itself and its
    neighbours and keeps only the edges between different such ids, so the graph
    shrinks until nothing is left of it. The smallest id of a component always
    survives. A star or a clique takes one round. At the end the rounds' maps are
    chained. Edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL"), "edges")
    maps = []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component"))
        maps.append(stored(nearest, "nearest"))
        end_a = maps[-1].select(F.col("id").alias("a"), F.col("component").alias("new_a"))
        end_b = maps[-1].select(F.col("id").alias("b"), F.col("component").alias("new_b"))
        edges = stored(
            edges.join(end_a, "a")
            .join(end_b, "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    result = maps.pop()
    while maps:
        later = result.select(F.col("id").alias("component"), F.col("component").alias("final"))
        result = stored(
            maps.pop().join(later, "component", "left").select("id", F.coalesce("final", "component").alias("component")),
            "components",
        )
    return result
