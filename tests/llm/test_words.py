"""Word splitting and hashing against plain Python."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.words import LOWER, rolling_hashes, slices, split_words, window_hashes, word_hashes

WORD = re.compile("[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbé日 \t\n\x0b\x1f", max_size=30)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_are_runs_between_ascii_white_space(texts):
    words = split_words(pa.array(texts, pa.string()))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends, strict=True)]
    assert found == [w for t in texts for w in WORD.findall(t or "")]
    assert words.counts().tolist() == [len(WORD.findall(t or "")) for t in texts]


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_for_equal_words_and_windows_only(texts):
    words = split_words(pa.array(texts, pa.string()), LOWER)
    hashes = word_hashes(words)
    plain = [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends, strict=True)]
    assert len(set(hashes.tolist())) == len(set(plain))
    windows, at = window_hashes(hashes, words.bounds, 3)
    expected = [(i, tuple(plain[i: i + 3])) for a, b in zip(words.bounds, words.bounds[1:], strict=False) for i in range(a, b - 2)]
    assert at.tolist() == [i for i, _ in expected]
    assert len(set(windows.tolist())) == len({w for _, w in expected})
    rolled = rolling_hashes(hashes, 3)[at]
    assert len(set(rolled.tolist())) == len({w for _, w in expected})


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (5, 50, 0, 3, 200, 1)] + [None]})
    parts = list(slices(iter([batch]), "text", size=60))
    assert len(parts) > 1
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
