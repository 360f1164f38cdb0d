import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows."""

    def build(rows):
        return spark.createDataFrame([(*r, None, None, None) for r in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")

    return build
