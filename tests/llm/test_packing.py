import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.packing import VOCABULARY, Capacity, best_fit, pack

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_and_sequences(docs_of, prose):
    odd = ["a  b", "a \n b", " x", "say <|endoftext|> now", "it's  　b", " ", "  ", "\n\n a", "a 's b' 123 4\x85 c", "日本語 text", "x" * 9000]
    rows = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, prose(6000))] + [(10 + i, x) for i, x in enumerate(odd)] + [(100 + i, prose(1 + i * 3)) for i in range(200)]
    got = pack(docs_of(rows), os.path.join(FOLDER, VOCABULARY)).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        start, stop, piece = 0, (len(ids) - 1) % 1024 + 1, 0
        while start < len(ids):
            expected.append((doc_id, piece, start, stop - start, crc32(np.array(ids[start:stop], "<u4").tobytes())))
            start, stop, piece = stop, stop + 1024, piece + 1
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= -(-sum(r.length for r in got) // 1024) + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    random = np.random.default_rng(3)
    histogram = {int(n): int(c) for n, c in zip(random.permutation(99)[:60] + 1, random.integers(1, 500, 60))}
    capacity = Capacity(100, 4, 5500)
    histogram = {n: c for n, c in histogram.items() if n * n <= 5500}
    bins, pieces = defaultdict(list), defaultdict(set)
    for length, first, each, first_bin, n, offset in best_fit(histogram, capacity, by):
        for b in range(n):
            for k in range(each):
                bins[first_bin + b].append((offset + k * length, length))
                pieces[length].add(first + b * each + k)
    assert {n: set(range(c)) for n, c in histogram.items()} == pieces
    for parts in bins.values():
        assert len(parts) <= 4 and sum(n * n for _, n in parts) <= 5500
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0, *(n for _, n in sorted(parts))]))[:-1]
        assert sum(n for _, n in parts) <= 100
    with pytest.raises(ValueError):
        best_fit({80: 1}, capacity)


def test_no_rows(docs_of):
    assert pack(docs_of([]), os.path.join(FOLDER, VOCABULARY)).count() == 0
