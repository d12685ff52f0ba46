import tempfile

import pytest

from storeline.session import get_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = get_session("local[8]", conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": folder, "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for the test: null, empty, blank and very long texts, repeated rows, and a column whose name clashes with inner ones."""
    texts = [None, "", " \n\t", "one", "Two  words", "same text as another one here", "same text as another one here", "x" * 30_000, "word " * 20_000, "Ünï\x1ccode ΟΔΟΣ 日本 <|endoftext|> 😀"]
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", 0, "clash") for i, t in enumerate(texts)] + [(3, "one", "en", None, 0, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component string")
