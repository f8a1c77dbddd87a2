import pytest

#: Made-up texts: null, empty, blank, repeated, non-ASCII, very long, and one
#: whose only word has no letter.
ODD_TEXTS = [None, "", " \n\t ", "same words here", "same words here", "Ünïcödé   текст 中文 🙂 ß",
             "x" * 200_000, "word " * 30_000, "123 456", "\x00\x1f\x85 a\xa0b"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated ids and columns whose names operators
    may be tempted to use themselves."""
    rows = [(i if i else None, t, "en" if i % 2 else None, None if i % 3 else "s", 1, "kept")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows + rows[3:5], "doc_id long, text string, lang string, source string, size long, bucket string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
