"""The streaming encoder against the vocabulary file's own library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.byte_bpe import WORDS, ByteBpe, decode_ids, encode_and_decode, encode_texts, sufficient_lookahead


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return lambda text: np.array(out.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), out


@pytest.fixture(scope="module")
def own(path):
    return ByteBpe(path)


ODD = ["", " ", "   a  b   ", "it's we'll THEY'RE", "a  b　 c \n\n  d\t", "x\x1cy\x85 z", "日本語テキスト 한국어 ไทย", "🙂👩‍👩‍👧 é é",
       "<|endoftext|>", "a <|endoftext|>  <|endoftext|>b <|endoftext", "�\x00\x7f", "1234567½² ٣٤", "=" * 700, "ab" * 3000]


def test_equals_the_library(own, library, sample):
    encode, full = library
    rng = random.Random(5)
    parts = [full.decode([i]) for i in range(50_000)]
    texts = [*ODD, *("".join(rng.choices(parts, k=200)) for _ in range(40)), *(r.text or "" for r in sample.limit(60).collect())]
    for text in texts:
        assert own.encode(text) == encode(text)
        assert own.decode(encode(text)) == text
    for _ in range(50):  # ids that stand for broken characters
        ids = rng.choices(range(50_257), k=40)
        assert own.decode(np.array(ids, "<u4").tobytes()) == full.decode(ids, skip_special_tokens=False)


def test_long_words_are_cut_only_where_nothing_changes_any_more(own, library):
    encode, full = library
    rng = random.Random(6)
    letters = [t for t in (full.decode([i]) for i in range(50_000)) if t.isalpha()]
    for _ in range(40):
        text = "".join(rng.choices(letters, k=400))
        ids = [own.id_of[t] for word in WORDS.finditer(text) for tokens in own.stream(word[0].encode(), block=128) for t in tokens]
        assert b"".join(ids) == encode(text)


def test_lookahead_follows_chains_of_stronger_merges():
    # "ab" waits for b+c, which waits for c+d, which waits for nothing.
    assert sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    assert sufficient_lookahead([]) == 0


def test_columns_nulls_and_one_very_long_text(make_docs, path):
    docs = make_docs(["a b", None, "", "word " * 400_000, (0, "a b")]).withColumnRenamed("source", "ids")
    rows = {r.text: r for r in encode_and_decode(docs, path, keep=("doc_id", "text")).collect()}
    assert rows[None].ids == b"" and rows[None].decoded == "" and rows["a b"].decoded == "a b"
    assert rows["word " * 400_000].decoded == "word " * 400_000
    back = decode_ids(encode_texts(docs, path), path)
    assert sorted(r.text for r in back.collect()) == sorted(["a b", "", "", "word " * 400_000, "a b"])
    assert encode_and_decode(make_docs([]), path).count() == 0
