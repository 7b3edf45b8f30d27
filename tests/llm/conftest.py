"""Rows for the text operators. All texts are made up for the tests."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, a int"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds documents from ``(doc_id, text[, lang])``, with extra columns whose
    names also occur inside the operators."""

    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "src", len(r[1] or ""), "x", 1) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return build


@pytest.fixture
def vocabulary():
    return [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("nt", "s", "rd", "v") for c in ("a", "ing", "o", "er", "us")]


@pytest.fixture
def prose(vocabulary):
    """Reproducible sentences of made-up words."""
    source = random.Random(7)
    return lambda n: " ".join(source.choice(vocabulary) for _ in range(n))
