from __future__ import annotations

import pytest
from texts import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty, blank and very long texts, repeated rows, and columns named like the operators' own."""
    rows = [
        (1, words(60, 1), "xx", "a", 1),
        (2, words(60, 1), "xx", "a", 1),
        (3, None, None, None, None),
        (4, "", "xx", "b", 0),
        (5, " \n\t ", "xx", "b", 4),
        (6, words(120_000, 2), "yy", "b", None),
        (7, words(80, 3), None, "é", 7),
        (7, words(80, 3), None, "é", 7),
        (None, words(70, 4), "xx", None, 1),
        (None, words(75, 5), "xx", None, 1),
        (8, "<b> \x00 | *** ü\u00a0ß 日本語 'tis", "yy", "a", 9),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    clashing = ("size", "key", "row", "m", "fingerprint", "component_id", "identity", "taken", "target", "kept", "probability", "n_words", "line", "copy")
    for name in clashing:
        table = table.selectExpr("*", f"'own' as {name}")
    return table


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
