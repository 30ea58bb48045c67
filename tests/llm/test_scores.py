"""Quality, toxicity, tokens and the source mix: held-out accuracy, round trips, expected shares."""

import gc
import os
import random
import struct
import weakref

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tillroll.llm import byte_pairs, quality, source_mix, toxicity
from tillroll.llm.store import read_table


def test_quality_keeps_prose_and_finds_junk(spark):
    tables = data_dir("sf0.01")
    found = quality.document_quality(spark, tables).join(read_table(spark, tables, "labels").withColumnRenamed("quality", "label"), "doc_id")
    rows = found.filter("label IS NOT NULL").collect()
    good = [r["kept"] for r in rows if r["label"] == 1]
    junk = [r["kept"] for r in rows if r["label"] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.1 * len(junk)


def test_quality_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert quality.drop_junk(docs).columns == docs.columns
    assert quality.drop_junk(make_docs([])).count() == 0


def test_toxicity_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    rows = toxicity.document_toxicity(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").filter("held_out AND toxic IS NOT NULL").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_disguised_words_are_restored(spark):
    cost = toxicity.corpus_pair_cost(read_table(spark, data_dir("sf0.01"), "documents"))
    words = {"1d10t": "idiot", "l.o.s.e.r": "loser", "stuuuupid": "stupid", "tr@sh": "trash", "plain": "plain"}
    assert {w: toxicity.restore_word(w, cost) for w in words} == words


def test_spaced_and_long_disguises_are_read(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents")
    reader, _ = toxicity.train_toxicity(docs, read_table(spark, data_dir("sf0.1"), "labels"))
    insult = min(reader.strongest("stupid")[0], reader.strongest("idiot")[0])
    assert insult > 1
    # Made up for the test: insults with gaps, signs and stretched letters.
    for text in (
        "the a s t u p i d of", "the s t u p i d i d i o t of", "the i d ! o t of", "the s  t  u  p  i  d of", 'the "i d i o t". of',
        "the s.t.u.p.i.d.i.d.i.o.t of", f"the st{'u' * 60}pid of", f"the s{'.' * 30}t{'.' * 30}upid of",
    ):
        assert reader.strongest(text)[0] >= insult, text
    assert {"stupid", "idiot"} <= set(toxicity.restore_words("s t u p i d i d i o t", reader.pair_cost, reader.common))
    assert toxicity.SPACED.findall("so a b c d so x y so") == ["a b c d"]


def test_toxicity_of_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([(5, 1), (4, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    for docs in (make_docs(odd_rows), make_docs([])):
        reader, weights = toxicity.train_toxicity(docs, labels)
        scores = docs.select(toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(reader), weights).alias("s"))
        assert all(0 <= r["s"] <= 1 for r in scores.collect())


def test_toxicity_learns_from_every_label(spark):
    # Made up for the test: an insult that 40 of 60,000 labelled documents have.
    toxic = F.col("id") % 1500 == 0
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(toxic, "grubb").otherwise("some plain words").alias("text"), toxic.cast("int").alias("toxic"))
    reader, _ = toxicity.train_toxicity(rows.drop("toxic"), rows.drop("text"))
    expected = toxicity.word_weights(np.array([40.0]), np.array([40.0]), 40.5 / 60_001)[0]
    assert abs(reader.strongest("grubb")[0] - expected) < 1e-4


def test_packed_words_are_small_and_come_back():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 600, 20_000):
        words = rng.choice(toxicity.BUCKETS, n, replace=False).tolist()
        packed = toxicity.packed_words(words)
        assert toxicity.unpacked_words(packed).tolist() == sorted(words)
        assert len(packed) < 20 + 2 * n  # four bytes a word before packing


def test_toxicity_weights_equal_those_of_one_matrix(spark):
    rng = np.random.default_rng(3)
    strongest = rng.random((500, 3)) * 5
    toxic = (strongest.sum(axis=1) + rng.normal(size=500) > 9).astype(int)
    rows = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(toxic, strongest, strict=True)], "toxic int, strongest array<double>")
    assert np.allclose(toxicity.fit_strongest(rows), quality.fit_linear(strongest, toxic.astype(float), rounds=30), atol=1e-6)


def test_tokens_equal_the_library_and_decode_to_the_text(spark, make_docs, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = byte_pairs.load_vocabulary(spark)
    rng = random.Random(5)
    letters = "aabcthe  'sllrn\n\t1239!?#éß漢\x1c　\U0001f600"
    texts = ["<|endoftext|> a<|endoftext|>", "a" * 500, *["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(500)]]
    docs = make_docs([*odd_rows, *[(100 + i, t) for i, t in enumerate(texts)]])
    encoded = byte_pairs.encode_documents(docs, vocabulary).withColumn("back", byte_pairs.decode_ids(F.col("ids"), vocabulary))
    for row in encoded.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row['n_tokens']}I", row["ids"])) == ids
        assert row["back"] == (row["text"] or "")
    both = docs.select("doc_id", byte_pairs.round_trip(F.col("text"), vocabulary).alias("t")).select("doc_id", "t.ids", "t.text")
    assert sorted(both.collect(), key=str) == sorted(encoded.select("doc_id", "ids", "back").collect(), key=str)


def test_encoded_documents_say_whether_they_decode(spark, make_docs, odd_rows):
    rows = corpus_pipeline.encode(spark, make_docs(odd_rows), "").collect()
    assert len(rows) == len(odd_rows) and all(r["decodes"] for r in rows)


def test_words_forgotten_are_encoded_alike(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = byte_pairs.ByteLevelVocabulary(file.read())
    texts = ["one two three four five", "one six", "seven eight nine ten", "two one ten"]
    first = [vocabulary.encode(t) for t in texts]
    assert [vocabulary.encode(t) for t in texts] == first
    assert [vocabulary.decode(ids) for ids in first] == texts
    assert len(vocabulary.known) + len(vocabulary.known.older) < 12


def test_vocabulary_is_freed_as_soon_as_it_is_dropped():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = byte_pairs.ByteLevelVocabulary(file.read())
    vocabulary.encode("some words")
    left = weakref.ref(vocabulary)
    gc.disable()
    try:
        del vocabulary
        assert left() is None
    finally:
        gc.enable()


def test_source_mix_reaches_its_weights(spark, make_docs):
    docs = make_docs([(i, f"t{i}") for i in range(6000)], "big").union(make_docs([(i, f"u{i}") for i in range(2000)], "small"))
    mixed = source_mix.mix_sources(docs, source_mix.source_rates(docs, {"big": 1, "small": 3}))
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["big"] - 2000) < 250 and abs(shares["small"] - 6000) < 350
    again = source_mix.mix_sources(docs.repartition(7), source_mix.source_rates(docs, {"big": 1, "small": 3}))
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_source_mix_of_odd_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows, None)
    mixed = source_mix.mix_sources(docs, source_mix.source_rates(docs))
    assert mixed.columns == [*docs.columns, "copy"]
    named = docs.withColumn("Copy", F.lit("mine"))
    assert source_mix.mix_sources(named, source_mix.source_rates(named), number=None).columns == named.columns
    assert source_mix.mix_sources(named, source_mix.source_rates(named)).columns == mixed.columns
    empty = make_docs([])
    assert source_mix.mix_sources(empty, source_mix.source_rates(empty)).count() == 0


def test_poisson_steps_have_the_right_mean():
    for mean in (0.0, 0.3, 4.0, 900.0, 20_000.0):
        law = source_mix.poisson_steps(mean)
        expected = law["first"] + sum(1 - s for s in law["steps"])
        assert abs(expected - mean) < 1e-6 * (1 + mean)
