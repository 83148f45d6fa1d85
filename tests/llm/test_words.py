from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.words import ngram_hashes, slices, word_hashes

from .support import words

TEXTS = st.lists(st.none() | st.text("aAbB \t\n\x0b\x1c é", max_size=30), max_size=8)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_words_and_ngrams_are_equal_exactly_when_their_hashes_are(texts):
    hashes, counts = word_hashes(pa.array(texts, pa.string()))
    expected = [words(t) for t in texts]
    assert counts.tolist() == [len(w) for w in expected]
    flat = [w for row in expected for w in row]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) \
        == len(set(hashes.tolist()))
    grams, row = ngram_hashes(hashes, counts, 3)
    plain = [(i, tuple(w[j:j + 3])) for i, w in enumerate(expected) if w
             for j in range(max(1, len(w) - 2))]
    assert row.tolist() == [i for i, _ in plain]
    pairs = set(zip((g for _, g in plain), grams.tolist(), strict=True))
    assert len(pairs) == len({g for _, g in plain}) == len(set(grams.tolist()))


def test_slices_hold_all_rows_in_order_and_little_text():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 50, None, "b" * 500, "", "c" * 60, "d"]})
    parts = list(slices(iter([batch]), most=100))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(p.num_rows == 1 or sum(len(x or "") for x in p["text"].to_pylist()) <= 100
               for p in parts)
    assert np.sum([p.num_rows for p in parts]) == 6
