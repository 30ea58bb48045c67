"""Products bought together and recommendations: against brute force, with huge and empty baskets."""

from collections import Counter
from itertools import combinations, permutations

import pytest

from tillroll.operators import baskets

LINE = "InvoiceNo string, StockCode string, Description string, Quantity long, CustomerID long, TotalPrice decimal(38,4)"


def _lines(spark, rows):
    return spark.createDataFrame([(i, c, d, q, u, None) for i, c, d, q, u in rows], LINE).repartition(4)


def _rules(sold, one_in):
    """Rules from {invoice: products}."""
    n, held = len(sold), Counter(p for products in sold.values() for p in products)
    both = Counter(pair for products in sold.values() for pair in permutations(products, 2))
    return {(a, b): (k, k / n, k / held[a], k / held[a] / (held[b] / n)) for (a, b), k in both.items() if k * one_in >= n}


@pytest.mark.parametrize("block", [3, baskets.BLOCK])
def test_rules_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    everything = [f"p{i}" for i in range(40)]
    sold = {f"i{k}": {everything[(k * j) % 40] for j in range(k % 7 + 1)} for k in range(120)} | {"all": set(everything)}
    rows = [(i, p, p, 1, 7) for i, products in sold.items() for p in products]
    # repeated lines, returns, and lines without an invoice or a code count for nothing
    rows += rows[:9] + [("all", "gone", None, -1, 7), (None, "p1", None, 2, 7), ("none", None, None, 2, 7)]
    for one_in in (30, 1000):
        found = {(r["bought"], r["also_bought"]): tuple(r)[2:] for r in baskets.basket_rules(_lines(spark, rows), one_in).collect()}
        expected = _rules(sold, one_in)
        assert found.keys() == expected.keys()
        assert all(found[pair] == pytest.approx(rule) for pair, rule in expected.items())
    assert len(expected) == 40 * 39


def test_no_rules_without_pairs(spark):
    rules = baskets.basket_rules(_lines(spark, [("i1", "a", "A", 1, 1), ("i2", "b", "B", 1, 1)]))
    assert rules.count() == 0
    assert baskets.basket_rules(_lines(spark, []).limit(0)).count() == 0
    assert baskets.product_recommendations(_lines(spark, [("i1", "a", "A", 1, 1)]), rules).count() == 0


def test_recommendations_match_brute_force(spark):
    codes = "abcdefghijkl"
    rows = [(f"i{k}", c, f"name of {c}", 1, k % 9) for k in range(60) for c in {codes[k * j * j % 12] for j in range(1, k % 5 + 2)}]
    rows += [(f"x{c}", c, None, 1, 100) for c in codes]  # this customer has everything
    rows += [("y", "zz", "alone", 1, 101)]  # and this one nothing that others have
    lines = _lines(spark, rows)
    rules = baskets.basket_rules(lines)
    by_hand = {(r["bought"], r["also_bought"]): r["confidence"] for r in rules.collect()}
    expected = {}
    for customer in {r[4] for r in rows}:
        own = {r[1] for r in rows if r[4] == customer}
        best = {}
        for (a, b), confidence in sorted(by_hand.items()):
            if a in own and b not in own and confidence > best.get(b, (0,))[0]:
                best[b] = (confidence, a)
        ranked = sorted(best.items(), key=lambda item: (-item[1][0], item[0]))[:3]
        expected |= {(customer, k): (b, f"name of {b}", a, c) for k, (b, (c, a)) in enumerate(ranked, 1)}
    found = {(r["CustomerID"], r["rank"]): tuple(r)[2:] for r in baskets.product_recommendations(lines, rules, 3).collect()}
    assert found == expected and {c for c, _ in found} == set(range(9))


def test_every_pair_of_a_basket_is_counted_once(spark):
    row = spark.createDataFrame([(list(range(450)),)], "products array<long>")
    pairs = baskets._pair_counts(row).collect()
    assert {(r["a"], r["b"]) for r in pairs} == set(combinations(range(450), 2)) and {r["baskets"] for r in pairs} == {1}


def test_offers_are_picked_without_a_row_for_each_candidate(spark, monkeypatch):
    codes = [f"p{i:02}" for i in range(30)]
    rows = [(f"i{k}", codes[(k * j) % 30], None, 1, k % 11) for k in range(90) for j in range(1, k % 6 + 2)]
    lines = _lines(spark, rows)
    rules = baskets.basket_rules(lines).localCheckpoint()
    whole = baskets.product_recommendations(lines, rules)
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
    monkeypatch.setattr(baskets, "CELLS", 1)  # one customer at a time
    assert sorted(whole.collect()) == sorted(baskets.product_recommendations(lines, rules).collect())
    assert whole.count() > 11
