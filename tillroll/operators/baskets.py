"""Products bought together, and what to offer each customer next.

An invoice is a basket. Pairs are counted only among products that are in
enough baskets themselves, which loses no pair: a pair is never in more baskets
than its rarer product. There are at most ``one_in`` times the mean basket size of
such products, however many baskets there are, so what is kept per product or
per basket is bounded as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordinal_rank
from tillroll.operators.sales import stock_code_revenue
from tillroll.session import checkpointed

ONE_IN = 1000  # a pair counts if at least one basket in so many holds it
OFFERS = 10  # recommendations for a customer
BLOCK = 200  # products of a basket that are paired in one row
CELLS = 4_000_000  # rules that a task looks at in one go


def _bought(prepared: DataFrame) -> DataFrame:
    return prepared.where((F.col("Quantity") > 0) & F.col("StockCode").isNotNull())


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets that hold both ``a`` and ``b``, from one row per basket with its sorted ``products``.

    A basket is cut into blocks of products, and every pair of blocks is a row
    of its own. So a huge basket is paired by many tasks; most have one block.
    """
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(BLOCK))
    blocks = baskets.select("products", F.explode(starts).alias("left")).select(
        "products", "left", F.explode(F.sequence("left", F.size("products"), F.lit(BLOCK))).alias("right")
    )
    cut = blocks.select(*[F.slice("products", side, BLOCK).alias(side) for side in ("left", "right")])
    return (
        cut.repartition(F.xxhash64("left", "right"))
        .select("right", F.explode("left").alias("a"))
        .select("a", F.explode("right").alias("b"))
        .where(F.col("b") > F.col("a"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def basket_rules(prepared: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Ordered pairs of products that at least one basket in ``one_in`` holds together.

    ``confidence`` is the share of baskets with ``bought`` that also hold
    ``also_bought``; ``lift`` compares it with that product's share of all baskets.
    A basket holds a product once, whatever the number of lines.
    """
    items = checkpointed(_bought(prepared).where(F.col("InvoiceNo").isNotNull()).select("InvoiceNo", "StockCode").distinct())
    n = F.lit(items.select(F.count_distinct("InvoiceNo")).first()[0])
    enough = F.col("baskets") * one_in >= n
    frequent = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets")).where(enough)
    # Short numbers stand for the codes while pairs are counted; they must not change in between.
    frequent = checkpointed(frequent.withColumn("id", F.monotonically_increasing_id()))
    baskets = (
        items.join(frequent.select("StockCode", "id"), "StockCode")
        .groupBy("InvoiceNo")
        .agg(F.sort_array(F.collect_list("id")).alias("products"))
        .where(F.size("products") > 1)
    )
    pairs = _pair_counts(baskets).where(enough)
    for side in ("a", "b"):
        named = frequent.select(F.col("id").alias(side), F.struct(F.col("StockCode").alias("code"), F.col("baskets").alias("held")).alias(f"_{side}"))
        pairs = pairs.join(named, side)
    both = F.array(F.struct(F.col("_a").alias("x"), F.col("_b").alias("y")), F.struct(F.col("_b").alias("x"), F.col("_a").alias("y")))
    total = n.cast("double")
    return pairs.select("baskets", F.inline(both)).select(
        F.col("x.code").alias("bought"),
        F.col("y.code").alias("also_bought"),
        "baskets",
        (F.col("baskets") / total).alias("support"),
        (F.col("baskets") / F.col("x.held")).alias("confidence"),
        ((F.col("baskets") / F.col("x.held")) / (F.col("y.held") / total)).alias("lift"),
    )


def _first_offers(ids, bought, also_bought, n: int):
    """The function for ``mapInPandas`` that finds the ``n`` best offers of each customer.

    ``ids`` are all products in order; ``bought`` and ``also_bought`` hold each rule's
    products as positions in it, best rule first. The function refers to nothing in this
    package, so Spark ships it to the Python workers by value.
    """
    rules, width = len(bought), len(ids)
    place = np.argsort(bought, kind="stable")  # each product's rules side by side, best first
    start = np.searchsorted(bought[place], np.arange(width + 1))
    at_once = max(1, CELLS // max(rules, width, 1))

    def offers(batches):
        import pandas as pd

        for batch in batches:
            for first in range(0, len(batch), at_once):
                part = batch.iloc[first : first + at_once]
                who = np.repeat(np.arange(len(part)), part["own"].map(len))
                own = np.searchsorted(ids, np.concatenate(part["own"].to_numpy()))
                many = start[own + 1] - start[own]
                found = place[np.repeat(start[own] - np.cumsum(many) + many, many) + np.arange(many.sum())]
                # one row per customer, one column per product: the best rule that offers it
                best = np.full(len(part) * width, rules)
                np.minimum.at(best, np.repeat(who, many) * width + also_bought[found], found)
                best[who * width + own] = rules
                best = np.partition(best.reshape(-1, width), min(n, width) - 1, axis=1)[:, :n]
                best.sort(axis=1)
                row, rank = np.nonzero(best < rules)
                yield pd.DataFrame(
                    {"CustomerID": part["CustomerID"].to_numpy()[row], "rank": rank + 1, "place": best[row, rank] + 1}
                )

    return offers


def product_recommendations(prepared: DataFrame, rules: DataFrame, n: int = OFFERS) -> DataFrame:
    """The ``n`` products each customer is most likely to add to what they buy already.

    A product is as good as its best rule from one of the customer's own products.
    All rules are ranked once, in the order in which customers are to see them, so
    that a rule's rank alone decides everything after that. There are few rules,
    however many baskets (see above), so every task gets them all, as numbers, and
    picks a customer's offers from one row with their products.
    """
    ranked = ordinal_rank(rules, [F.col("confidence").desc(), F.col("also_bought").asc(), F.col("bought").asc()], "place")
    codes = ranked.select(F.explode(F.array("bought", "also_bought")).alias("StockCode")).distinct()
    codes = checkpointed(codes.withColumn("id", F.monotonically_increasing_id()))
    numbered = ranked
    for side in ("bought", "also_bought"):
        numbered = numbered.join(codes.select(F.col("StockCode").alias(side), F.col("id").alias(f"_{side}")), side)
    table = numbered.select("place", "_bought", "_also_bought").toArrow().sort_by("place")
    ids = np.sort(codes.select("id").toArrow()["id"].to_numpy())
    sides = [np.searchsorted(ids, table[side].to_numpy()) for side in ("_bought", "_also_bought")]
    own = (
        _bought(prepared)
        .join(codes, "StockCode")
        .select("CustomerID", "id")
        .distinct()
        .groupBy("CustomerID")
        .agg(F.collect_list("id").alias("own"))
    )
    top = own.mapInPandas(_first_offers(ids, *sides, n), "CustomerID bigint, rank int, place bigint")
    names = stock_code_revenue(prepared).select("StockCode", "Description")
    offers = ranked.select("place", F.col("also_bought").alias("StockCode"), F.col("bought").alias("because"), "confidence")
    return top.join(offers.join(names, "StockCode", "left"), "place").select(
        "CustomerID", "rank", "StockCode", "Description", "because", "confidence"
    )


def _basket_sql(body: str) -> str:
    from tillroll.operators.prepare import PREPARED_LINES_SQL

    return f"""
WITH prepared AS ({PREPARED_LINES_SQL}),
items AS (SELECT DISTINCT InvoiceNo, StockCode FROM prepared
          WHERE Quantity > 0 AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL),
n AS (SELECT COUNT(DISTINCT InvoiceNo) AS n FROM items),
held AS (SELECT StockCode, COUNT(*) AS held FROM items GROUP BY StockCode),
pairs AS (SELECT x.StockCode AS bought, y.StockCode AS also_bought, COUNT(*) AS baskets
          FROM items x JOIN items y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY ALL),
rules AS (SELECT bought, also_bought, baskets, baskets / n AS support, baskets / b.held AS confidence,
                 baskets / b.held / (a.held / n) AS lift
          FROM pairs, n, held a, held b
          WHERE a.StockCode = also_bought AND b.StockCode = bought AND 1000 * baskets >= n)
{body}"""


# Reference SQL (DuckDB) over ``invoice_lines``; it pairs all products, frequent or not.
BASKET_RULES_SQL = _basket_sql("SELECT * FROM rules")
PRODUCT_RECOMMENDATIONS_SQL = _basket_sql(
    """,
own AS (SELECT DISTINCT CustomerID, StockCode FROM prepared WHERE Quantity > 0 AND StockCode IS NOT NULL),
reasons AS (SELECT CustomerID, also_bought AS StockCode, bought AS because, confidence,
                   ROW_NUMBER() OVER (PARTITION BY CustomerID, also_bought ORDER BY confidence DESC, bought) AS place
            FROM own JOIN rules ON bought = StockCode),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY confidence DESC, StockCode) AS rank
           FROM reasons ANTI JOIN own USING (CustomerID, StockCode) WHERE place = 1),
named AS (SELECT StockCode, Description,
                 ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY COUNT(*) DESC, Description) AS place
          FROM prepared WHERE Description IS NOT NULL GROUP BY StockCode, Description)
SELECT r.CustomerID, CAST(rank AS INTEGER) AS rank, r.StockCode, d.Description, because, confidence
FROM ranked r LEFT JOIN named d ON d.StockCode = r.StockCode AND d.place = 1 WHERE rank <= 10"""
)
