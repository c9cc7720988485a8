import pytest

from tests.conftest import sf0001, spark


@pytest.fixture
def documents(spark):
    def make(*rows):
        """Rows of (doc_id, text) or (doc_id, text, source), with the columns of the documents table."""
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return make
