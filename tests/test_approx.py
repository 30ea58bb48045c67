"""Approximate answers stay within their stated bounds of the exact ones."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import approx, customers, sales
from tillroll.plans import dashboard


@pytest.fixture(scope="module")
def prepared(spark):
    return dashboard.prepared(spark, data_dir("sf0.01")).cache()


def test_distinct_customers_within_five_percent(prepared):
    exact = {r["Country"]: r["customers"] for r in sales.country_kpis(prepared).collect()}
    got = {r["Country"]: r["customers_estimate"] for r in approx.approx_customers_per_country(prepared).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def _position_ok(values, v, q, tol):
    m = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * m <= q * m <= hi + tol * m


def test_order_value_quantiles(prepared):
    values = sorted(float(r[0]) for r in sales.invoice_totals(prepared).select("revenue").collect())
    row = approx.approx_order_value_quantiles(prepared).first()
    assert row["p50"] <= row["p90"] <= row["p99"]
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert _position_ok(values, row[name], q, 0.001)


def test_rfm_edges(prepared):
    metrics = customers.rfm_metrics(prepared)
    rows = {r["metric"]: r for r in approx.approx_rfm_edges(metrics).collect()}
    assert set(rows) == {"Recency", "Frequency", "MonetaryValue"}
    for metric, row in rows.items():
        values = sorted(float(r[0]) for r in metrics.select(metric).collect() if r[0] is not None)
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _position_ok(values, row[name], q, 0.01)


def test_heavy_hitters(spark, prepared):
    sold = prepared.where((F.col("Quantity") > 0) & F.col("Description").isNotNull())
    exact = {r[0]: r[1] for r in sold.groupBy("Description").agg(F.sum("Quantity")).collect()}
    total = sum(exact.values())
    # a small summary per task makes the bound bite on this table
    got = {r[0]: r[1] for r in approx.approx_top_products(prepared.repartition(6), k=300, share=0.0075).collect()}
    bound = total / 301
    for d, units in exact.items():
        if units > 0.01 * total:
            assert d in got
        if units < 0.005 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= bound


def test_task_function_needs_only_pandas(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tillroll.operators.approx import _summaries

    blob = tmp_path / "summarise.pkl"
    blob.write_bytes(cloudpickle.dumps(_summaries(2)))
    script = (
        "import pickle, pandas, sys\n"
        "f = pickle.load(open(sys.argv[1], 'rb'))\n"
        "batch = pandas.DataFrame({'Description': ['a', 'b', 'a', 'c'], 'Quantity': [5, 1, 4, 1]})\n"
        "out = next(f(iter([batch])))\n"
        "print(int(out['count'].sum()), sorted(d for d in out['Description'] if d is not None))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script, str(blob)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120
    )
    assert done.returncode == 0, done.stderr
    # with two counters the third-largest count (1) is subtracted: only 'a' stays, at 8;
    # the task's 11 units ride along on the row without a description
    assert done.stdout.split() == ["19", "['a']"]
