import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, row long"


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with columns operators use too."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, 0.5, 7) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return build
