"""Word splitting and hashing agree with plain Python on ordinary and odd texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.llm.words import SLICE_BYTES, chosen_positions, slices, split_words, whole_windows, windows

TEXT = st.one_of(st.none(), st.text(alphabet="aB é\n\t\x1c\xa0语", max_size=40))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT, max_size=6), st.integers(0, 3))
def test_words_and_windows_match_python(texts, skip):
    column = pa.array(texts, pa.string())[skip:]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in column.to_pylist()]
    words = split_words(column)
    assert words.counts().tolist() == [len(w) for w in expected]
    flat = [w for own in expected for w in own]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)] == flat
    assert len(set(words.hashes.tolist())) == len(set(flat))
    pairs = [tuple(own[i : i + 2]) for own in expected for i in range(len(own) - 1)]
    hashes = windows(words.hashes, 2)[whole_windows(words.first, 2)]
    assert len(hashes) == len(pairs) and len(set(hashes.tolist())) == len(set(pairs))


def test_equal_windows_choose_the_same_words():
    rng = np.random.default_rng(5)
    order = rng.integers(0, 50, 300).astype(np.uint64)
    at, chosen = chosen_positions(order, np.array([0, 120, 120, 303]), 10, 4)
    for start, place in zip(at, chosen):
        own = order[start : start + 7]
        assert place - start == np.argmin(own)


def test_slices_keep_every_row_and_give_long_texts_their_own():
    batch = pa.record_batch({"text": ["a" * 2 * SLICE_BYTES, None, "b", "c" * (SLICE_BYTES - 9), "d" * (SLICE_BYTES - 9)]})
    parts = list(slices(iter([batch, batch.slice(0, 0)])))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column(0).to_pylist()
    assert [p.num_rows for p in parts] == [1, 3, 1]
