import pytest


def make_documents(spark, texts, sources=None):
    """A documents table of these texts, with ids from 0."""
    rows = [(i, t, "en", (sources or {}).get(i, f"s{i % 3}"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture
def documents(spark):
    return lambda texts, sources=None: make_documents(spark, texts, sources)
