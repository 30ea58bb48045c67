"""Exact and near copies, repeated passages: against brute force and on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tillroll.llm import exact_copies, membership, near_copies, passages
from tillroll.llm.components import connected_components


def _prose(seed, words):
    rng = random.Random(seed)
    return [f"{rng.choice('bdfgklmn')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(words)]


def test_exact_copies_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        assert_same(exact_copies.exact_copies(spark, data_dir(scale)), data_dir(scale), exact_copies.EXACT_COPIES_SQL)


def test_exact_copies_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    # null equals empty; a blank text is one space; one of the three "a b" stays
    assert sorted(kept.collect(), key=str) == sorted(docs.filter("doc_id IN (1, 3, 4, 7) OR doc_id IS NULL").collect() + docs.filter("doc_id = 5").take(1), key=str)
    assert exact_copies.drop_exact_copies(make_docs([])).count() == 0
    assert exact_copies.find_exact_copies(make_docs([])).count() == 0


@pytest.mark.parametrize("broadcast_blocks", [membership.BROADCAST_BLOCKS, 0])
def test_unique_texts_pass_through_at_any_size(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(membership, "BROADCAST_BLOCKS", broadcast_blocks)
    for n in (3_000, 30_000, 300_000):
        ids = spark.range(n).withColumn("digest", F.sha2(F.col("id").cast("string"), 256))
        copies = ids.limit(50)
        marked = exact_copies.with_repeated(ids, ids.unionByName(copies))
        # all copies are found, and few others are taken for one
        assert marked.join(copies, "id").filter("repeated").count() == 50
        assert marked.filter("repeated").count() <= 50 + 0.01 * n


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (200, 200), (None, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_copies_match_brute_force(make_docs, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)  # so that the large group is split
    rng, rows = random.Random(1), []
    for family in range(6):
        base = _prose(family, 120)
        for _ in range(40 if family == 0 else 5):
            text = list(base)
            for _ in range(rng.randrange(7)):
                text[rng.randrange(120)] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(text)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if component[j] < component[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    component[i], changed = component[j], True
    found = {r["doc_id"]: r["component_id"] for r in near_copies.find_near_copies(make_docs(rows)).collect()}
    assert found == component
    assert {r["doc_id"] for r in near_copies.drop_near_copies(make_docs(rows)).collect()} == set(component.values())


def test_near_copies_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.find_near_copies(docs).collect()}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[5] == (1, 5) and found[6] == (1, 5)  # white space does not count
    assert found[None][1] is None
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.drop_near_copies(make_docs([])).count() == 0


def test_repeated_passages_are_cut_where_they_come_later(make_docs, odd_rows):
    passage = ". ".join(" ".join(_prose(s, 15)).capitalize() for s in range(5)) + "."
    one, two = " ".join(_prose(50, 30)), " ".join(_prose(51, 30))
    rows = [*odd_rows, (20, f"{one} {passage} {one[:40]}"), (21, f"{two} {passage} {two[:40]}"), (22, two + " and nothing else.")]
    found = passages.find_repeated_passages(make_docs(rows)).collect()
    assert [r["doc_id"] for r in found] == [21]
    (cut,) = found[0]["removed"]
    text = dict(rows)[21]
    assert text[cut["start"] : cut["end"]] == passage and cut["first_doc_id"] == 20
    assert found[0]["text"] == text.replace(passage, "")
    assert passages.find_repeated_passages(make_docs([])).count() == 0


def test_repeated_passages_may_start_and_end_inside_a_sentence(make_docs):
    rng, rows, first, expected = random.Random(3), [], {}, {}
    shared = [_prose(s, rng.choice([49, 50, 51, 90])) for s in range(100, 112)]
    for doc_id in range(60):
        words = _prose(200 + doc_id, 40)
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared) + _prose(rng.random(), rng.randrange(1, 9))
        words = [w.upper() + "." if rng.random() < 0.1 else w for w in words] if doc_id % 9 == 0 else words
        rows.append((doc_id, " ".join(words)))
        gone, lowered = set(), [w.lower() for w in words]
        for k in range(len(words) - 49):
            if first.setdefault(tuple(lowered[k : k + 50]), doc_id) != doc_id:
                gone.update(range(k, k + 50))
        if gone:
            expected[doc_id] = [w for k, w in enumerate(words) if k not in gone]
    found = {r["doc_id"]: r["text"].split() for r in passages.find_repeated_passages(make_docs(rows)).collect()}
    assert len(expected) > 20 and found == expected


def test_sentences_that_a_text_repeats_itself():
    lines = ["One two three four.", "Five six seven."]
    text = " ".join([*lines, "Eight.", *lines, *lines, "Nine."])
    (run,) = passages.own_repeats(text, 14)
    assert text[slice(*run)] == " ".join(lines * 2)
    assert passages.own_repeats(text, 15) == []


def test_near_copies_with_int_ids(make_docs):
    base = _prose(7, 120)
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(20)]
    docs = make_docs(rows).withColumn("doc_id", F.col("doc_id").cast("int"))
    kept = near_copies.drop_near_copies(docs)
    assert kept.schema == docs.schema and [r["doc_id"] for r in kept.collect()] == [0]
