"""Page texts, manifests and whitened vectors: against plain versions of the same work and on odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import main_text, manifest, singular_values, whitening

# Made up for the test: a page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x = "</p>";</script></head>
<body class="with-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Shop</a></ul></nav>
<div class="cookie-notice">We use cookies, many of them, and tell you so at some length here.</div>
<![if IE]><div id="top-banner">Buy now</div>
<main><h1>The &amp; headline</h1><p>A first   paragraph that goes on for a while, with <b>bold</b> and <i>other<br>words</i>.
<p>Short.<p>A last paragraph&nbsp;with &lt;signs&gt; that also goes on for quite a while.</p>
<aside>See also this</aside><form><label>Mail</label><input></form><table><tr><td>1<td>2</tr></table></main>
<div class="sidebar">Popular</div><section id="comments"><p>A reader writes a very long comment, longer than the article itself, with many words.</p></section>
<footer>&copy; Us</footer></body></html>"""
ARTICLE = """The & headline
A first paragraph that goes on for a while, with bold and other words.
Short.
A last paragraph with <signs> that also goes on for quite a while.
1 2"""


def test_article_without_what_surrounds_it():
    assert main_text.main_text(PAGE) == ARTICLE
    plain = PAGE.replace("<main>", '<div class="text">').replace("</main>", "</div>")
    assert main_text.main_text(plain) == ARTICLE


def test_texts_of_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    pages = {
        1: None, 2: "", 3: "   ", 4: "<nav>only a menu</nav>", 5: "no tags", 6: "<p>cut off in a <b>tag</b", 7: deep,
        8: "<p>a</p></div></article>&#xD800;<p>" + "word " * 300_000, 9: "<article><p>x</p><!-- never closed",
    }
    rows = [(i, html, "clash", "clash") for i, html in pages.items()] + [(5, "no tags", "clash", "clash")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, part string"))
    assert found.columns == ["page_id", "html", "text", "part", "n_chars"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert [texts[i] for i in (1, 2, 3, 4, 5, 7)] == ["", "", "", "", "no tags", "deep"]
    assert texts[6].startswith("cut off in a") and texts[9].startswith("x")
    assert texts[8] == "a\n\N{REPLACEMENT CHARACTER}\n" + " ".join(["word"] * 300_000)
    assert found.count() == 10 and found.filter("n_chars <> length(text)").count() == 0
    assert main_text.extract_main_text(found.limit(0)).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root of a list of digests, and for each of them what stands left and right of it on its way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append(("".join(nodes[k] for k in run if k < j), "".join(nodes[k] for k in run if k > j)))
        below = [[i for j in run for i in below[j]] for run in runs]
        nodes = [_hash(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 7, "": 8, "c": 9, "d": 65}, {"x": 4097, "y": 3}])
def test_manifest_matches_plain_trees(spark, sizes):
    leaves = [(name, i, _hash(name, str(i))) for name, size in sizes.items() for i in range(size)]
    found = manifest.build_manifest(spark.createDataFrame(leaves, "tree string, id long, digest string").repartition(3), [F.col("id").asc()])
    trees = {name: _tree([d for n, _, d in leaves if n == name]) for name in sorted(sizes)}
    root, above = _tree([subroot for subroot, _ in trees.values()])
    expected = {(n, i): (d, trees[n][0], root, trees[n][1][i] + above[sorted(sizes).index(n)]) for n, i, d in leaves}
    got = {(r["tree"], r["id"]): (r["digest"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in found.collect()}
    assert got == expected
    assert found.filter(manifest.folded(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    assert found.filter(manifest.folded(F.lit("0"), F.col("path")) == F.col("root")).count() == 0


def test_manifest_of_odd_documents(spark, make_docs, odd_rows, tmp_path):
    docs = make_docs(odd_rows).withColumn("lang", F.when(F.col("doc_id") > 2, F.col("lang")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(rows) == len(odd_rows) and len({r["root"] for r in rows}) == 1 and len({r["subroot"] for r in rows}) == 2
    # none of the texts of tampered rows has a capital letter, so no change shows
    assert all(r["verified"] for r in rows)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0


def _square(rows):
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


@pytest.mark.parametrize("case", ["random", "few rows", "equal values", "close values", "graded", "few directions", "nothing"])
def test_singular_values_and_directions(case):
    noise = np.random.default_rng(1)
    left, right = np.linalg.qr(noise.normal(size=(90, 24)))[0], np.linalg.qr(noise.normal(size=(24, 24)))[0]
    rows = {
        "random": noise.normal(size=(90, 24)),
        "few rows": noise.normal(size=(5, 24)),
        "equal values": np.eye(24),
        "close values": left * np.repeat([3, 2 + 1e-9, 2, 1], 6) @ right,
        "graded": left * 10.0 ** -np.linspace(0, 9, 24) @ right,
        "few directions": noise.normal(size=(90, 3)) @ noise.normal(size=(3, 24)),
        "nothing": np.zeros((3, 24)),
    }[case]
    squares, directions = singular_values.largest_directions(_square(rows), 20)
    exact = np.linalg.svd(rows, compute_uv=False)[:20] ** 2
    assert len(squares) == {"few rows": 5, "few directions": 3, "nothing": 0}.get(case, 20)
    np.testing.assert_allclose(squares, exact[: len(squares)], rtol=1e-6 if case == "graded" else 1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-13)
    np.testing.assert_allclose(rows.T @ (rows @ directions), directions * squares, atol=1e-12 * exact.max())


def test_whitened_vectors_match_a_direct_solution(spark, tmp_path):
    noise = np.random.default_rng(2)
    vectors = (noise.normal(size=(700, 6)) @ noise.normal(size=(6, 6)) + 5).astype(np.float32)
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(vectors)]
    # Made up for the test: rows that can't be used
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(40).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path), 4).toPandas()
    fixed = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    scaled = len(fixed) * fixed - fixed.sum(axis=0)
    centred = scaled / len(fixed)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fixed))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 4 * 700 and set(found["n"]) == {700} and found["identity_error"].max() < 1e-12
    got = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    exact = centred @ directions[:, :4] / np.sqrt(values[:4])
    np.testing.assert_allclose(got, exact * np.sign((got * exact).sum(axis=0)), atol=1e-10)
    ones = found[found["component"] == 1].sort_values("vec_id")
    assert ones["deviation"].tolist() == (scaled**2).sum(axis=1).tolist()
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), values[:4] / values.sum(), rtol=1e-12)


def test_whitening_without_variance(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    for name, rows in {"none": [], "null": [(1, None)], "equal": [(i, [0.5, 1.0]) for i in range(9)]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
    line = [(i, [float(i), 2.0 * i]) for i in range(9)]
    spark.createDataFrame(line, schema).write.parquet(f"{tmp_path}/line/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/line").count() == 9


def test_deviation_beyond_a_long_is_null(spark):
    vectors = spark.createDataFrame([(i, [1e8 * (i % 2)]) for i in range(2000)], "id long, vector array<double>")
    fit = whitening.fit_whitening(vectors)
    assert whitening.whiten(vectors, fit).filter("deviation IS NOT NULL").count() == 0
