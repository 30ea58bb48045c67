"""Weekly units of every product for the next four weeks, and how such forecasts did lately.

A product's level is its mean over some recent weeks, and all products share how
sales moved in the same weeks of last year. How many weeks to average, and
whether to trust last year, is decided by trying every way on earlier weeks of all
products together. A forecast that is tested on the last four weeks is chosen
and computed from the weeks before them alone.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date
from tillroll.session import checkpointed

AHEAD = 4  # weeks that are forecast at a time
TRIALS = 3  # earlier times at which every way is tried
SPANS = (1, 2, 4, 8, 13, 26, 52)  # weeks to average
YEAR = 52
HISTORY = max(SPANS) + AHEAD * (TRIALS + 1)  # weeks before the last one that are looked at


class Way(NamedTuple):
    """How to forecast: the mean of ``span`` weeks, adjusted by last year's course if ``seasonal``."""

    span: int
    seasonal: bool


WAYS = tuple(Way(*way) for way in product(SPANS, (False, True)))


def _course(totals: dict[int, float], now: int, ahead: int, way: Way) -> float:
    """What last year's week was, as a multiple of the weeks averaged; 1 without figures for it.

    Those weeks are taken a year earlier too, but for a whole year's mean, which holds every season once.
    """
    shift = 0 if way.span == YEAR else YEAR
    base = [totals.get(now - shift - i, 0) for i in range(way.span)]
    if not way.seasonal or now - shift - way.span + 1 < min(totals) or sum(base) <= 0:
        return 1.0
    return max(0.0, totals.get(now - YEAR + ahead, 0) * way.span / sum(base))


def _plans(totals: dict[int, float], plans: list[tuple[int, Way]]) -> Column:
    """A row for each plan and week ahead, as an array of constants."""
    return F.array(
        *[
            F.struct(
                F.lit(now).alias("now"),
                F.lit(now + ahead).alias("week"),
                F.lit(way.span).alias("span"),
                F.lit(way.seasonal).alias("seasonal"),
                F.lit(_course(totals, now, ahead, way)).alias("course"),
            )
            for now, way in plans
            for ahead in range(1, AHEAD + 1)
        ]
    )


def _forecasts(histories: DataFrame, plans: Column) -> DataFrame:
    """Forecast and actual units of every product for each row of ``plans``; ``units`` holds weeks -HISTORY to 0."""
    recent = F.slice("units", F.col("now") - F.col("span") + HISTORY + 2, F.col("span"))
    level = F.aggregate(recent, F.lit(0).cast("bigint"), lambda total, units: total + units) / F.col("span")
    return histories.select("product_id", "units", F.inline(plans)).select(
        "product_id",
        "now",
        "week",
        "span",
        "seasonal",
        F.when(F.col("week") <= 0, F.element_at("units", F.least("week", F.lit(0)) + HISTORY + 1)).alias("units"),
        (level * F.col("course")).alias("forecast"),
    )


def _best_way(errors: dict[tuple[int, Way], float], now: int) -> Way:
    """The way with the least error in the trials that were over by week ``now``."""
    tried = [now - AHEAD * i for i in range(1, TRIALS + 1)]
    return min(WAYS, key=lambda way: sum(errors.get((t, way), 0.0) for t in tried))


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Expected units of each product for the last four weeks and the next four.

    Week 0 ends on the latest date. ``units`` are the actual ones, NULL in weeks
    ahead. Forecasts for weeks -3 to 0 know nothing of those weeks. Rows without a
    product or a real ``yyyy-MM-dd`` date are left out; missing quantities are 0.
    """
    dated = sales.select("product_id", iso_date(F.col("date")).alias("date"), F.coalesce("quantity", F.lit(0)).alias("quantity"))
    dated = dated.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    last = dated.select(F.max("date")).scalar()
    week = -F.floor(F.date_diff(last, F.col("date")) / 7).cast("int")
    weekly = checkpointed(dated.groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units"), F.max(last).alias("last")))
    # one row for each week of the calendar
    totals = {r["week"]: float(r["units"]) for r in weekly.groupBy("week").agg(F.sum("units").alias("units")).collect()}
    if not totals:
        totals = {0: 0.0}
    # A product has at most one entry for each week that is looked at.
    entry = F.when(F.col("week") >= -HISTORY, F.struct("week", "units"))
    known = weekly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(entry)).alias("known"), F.max("last").alias("last"))
    filled = F.transform(F.sequence(F.lit(-HISTORY), F.lit(0)), lambda w: F.coalesce(F.try_element_at("known", w), F.lit(0)))
    histories = checkpointed(known.select("product_id", "last", filled.alias("units")))

    trials = [(-AHEAD * i, way) for i in range(1, TRIALS + 2) for way in WAYS]
    squared = F.pow(F.col("forecast") - F.col("units"), 2)
    tried = _forecasts(histories, _plans(totals, trials)).groupBy("now", "span", "seasonal").agg(F.sum(squared).alias("error"))
    errors = {(r["now"], Way(r["span"], r["seasonal"])): r["error"] for r in tried.collect()}  # one row for each trial
    chosen = _plans(totals, [(now, _best_way(errors, now)) for now in (-AHEAD, 0)])
    return (
        _forecasts(histories, chosen)
        .join(histories.select("product_id", "last"), "product_id")
        .select("product_id", "week", F.date_add("last", F.col("week") * 7).alias("week_end"), "units", "forecast")
    )
