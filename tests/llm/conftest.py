import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, known int, n_words int"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text, source) rows, with further columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7.0, 7, 7) for i, t, s in rows], COLUMNS)
    return make
