import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from ``(doc_id, text, source)`` rows, with columns whose names operators also use."""

    def build(rows):
        return spark.createDataFrame([(*r, "en", 1, "x") for r in rows], "doc_id long, text string, source string, lang string, size long, row string")

    return build
