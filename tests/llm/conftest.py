import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text), with columns whose names an operator could use itself."""

    def make(rows, source="web"):
        return spark.createDataFrame([(i, t, "en", source, len(t or ""), "r", "d", "k") for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests: nulls, empty and blank texts, a long text, repeated rows."""
    long = " ".join(f"word{i % 977}x{i % 13}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t"), (None, "no id here"), (4, long), (5, "a b"), (5, "a b"), (6, "a  b"), (7, "ß 漢字 \U0001f600")]
