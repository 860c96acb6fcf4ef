"""Token ids, pieces and packs, put together again."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.packing import pack_sequences, plan_packs
from ledgerlake.llm.tokens import tokenizer

ODD = ["Don't stop, it's 3 o'clock!", "<|endoftext|> in a text <|x|>", "ÀÉ naïve 123 a1b2 ²³ İß", "日本語 テキスト x", None, "", " \n ",
       "\x00\x01 a\x1cb   c d", "ΑΣ ΣΑΣ", "🙂🙂 x🙂", "_a_ --- <|x \ue000 private", "é combining", "a" * 5000]


def test_ids_equal_those_of_the_vocabulary_file(vocabulary, sample):
    texts = ODD + [r.text for r in sample.limit(80).collect()]
    encode = tokenizer(vocabulary)
    for _ in range(2):  # the second time from memory
        ids, bounds = encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[bounds[i]: bounds[i + 1]].tolist() == encode.exact.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=20))
def test_plan_places_every_piece_once(histogram):
    slots = plan_packs(histogram, 64)
    filled = defaultdict(list)
    for length, n in histogram.items():
        own = slots[slots[:, 0] == length]
        slot = own[np.searchsorted(own[:, 1], np.arange(n), side="right") - 1]
        for sequence, offset in zip(slot[:, 2] + np.arange(n) - slot[:, 1], slot[:, 3], strict=True):
            filled[int(sequence)].append((int(offset), length))
    assert sorted(filled) == list(range(len(filled)))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_sequences_hold_every_document(make_docs, vocabulary):
    texts = [*ODD, *(f"word {i} and more " * i for i in range(60)), "same", "same"]
    rows = pack_sequences(make_docs(texts), vocabulary, capacity=100, with_ids=True).collect()
    sequences, documents = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id][r.offset] = r.length
        documents[r.doc_id][r.start] = r.ids
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
        assert at <= 100
    exact = tokenizer(vocabulary).exact
    for i, text in enumerate(texts):
        ids = [x for start in sorted(documents[i]) for x in documents[i][start]]
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 1]


def test_little_padding(sample, vocabulary):
    rows = pack_sequences(sample, vocabulary).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in rows) > 0.97 * 2048 * len(rows)


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_nothing_to_pack(make_docs, vocabulary, texts):
    rows = pack_sequences(make_docs(texts), vocabulary).collect()
    assert [(r.length, r.doc_tokens, r.offset) for r in rows] == [(1, 1, 0)] * len(texts)
