import pytest

DOCS = "doc_id long, text string, lang string, spans int, sketch string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from a list of texts, with ids from 0 and columns whose names clash with operators' own."""
    return lambda texts: spark.createDataFrame([(i, text, "en", 1, "x") for i, text in enumerate(texts)], DOCS)
