import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import secret_scan as s

# All credentials here are made up for the tests.
BODY = "Q0w1E2r3T4y5U6i7O8p9A0s1D2f3G4"


def by_patterns(text):
    """Every pattern over the whole text, without keywords."""
    found = [(m.start(), 0, m.end()) for m in s._ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in s._ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


PARTS = ["secret", "Token", "PASSWORD", "api_key", "apikey", "passwd", "AKIA", "akia", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "=", ": ", '"', " ", "abc123", "_", "İ", "ſ", "\n", "é"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_same_as_the_patterns_alone(text):
    assert s.find_secrets(text) == by_patterns(text)


def test_checksums():
    good = f"ghp_{BODY}{s.checksum(BODY)}"
    assert s.find_secrets(f"use {good} now") == [(4, 3, 4 + len(good))]
    assert s.find_secrets(f"use {good[:-1]}! now") == []
    assert s.find_secrets(f"use ghp_{BODY}000000 now") == []


def test_odd_rows(docs_of):
    rows = [(1, None), (2, ""), (3, "x" * 200_000 + " token=abcdef"), (3, "token=abcdef"), (None, "AKIA" + "A" * 16)]
    got = sorted((str(r.doc_id), [tuple(x) for x in r.spans]) for r in s.secrets(docs_of(rows)).collect())
    assert got == [("1", []), ("2", []), ("3", [("assign", 0, 12)]), ("3", [("assign", 200_001, 200_013)]), ("None", [("access", 0, 20)])]
    assert s.secrets(docs_of([])).count() == 0
