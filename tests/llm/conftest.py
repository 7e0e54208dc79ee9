import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null, empty, blank, repeated, tied and very long, with a column named like an output."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [
        (1, None, None, "x"), (2, "", "a", "x"), (3, " \n\t ", "a", None), (4, base, "b", "x"), (5, base.upper(), "b", "x"),
        (6, base + " seventeen", None, "x"), (7, "another text\nthat differs", "b", "x"), (7, "another text\nthat differs", "b", "x"),
        (8, "word " * 60_000 + "end", "c", "x"), (9, "<|endoftext|> É 日本 ½\u0085 \u001c", "c", "x"), (10, "?! 12", "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string")
