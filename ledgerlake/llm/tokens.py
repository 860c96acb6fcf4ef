"""Token ids of whole text columns for a word-level BPE vocabulary file.

The vocabulary file's own library turns about half a megabyte a second into
ids.  Its pre-tokenizer drops white space, so the ids of a text are those of its
white-space separated chunks, one after another, and most chunks repeat.  So
each distinct chunk is encoded once and the ids of a batch are put together by
array look-ups.  Plain Latin chunks go through a faster encoder built from the
same merge list; every other chunk goes through the file's own library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm.words import Words, split_words, word_hashes

#: Stands for the end of a word in the byte strings of the fast encoder; a private-use character.
WORD_END = "\ue000"
LETTERS = "a-zß-öø-ÿ"
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9\n]+")
#: Distinct chunks kept between batches; beyond it the memory starts afresh.
KEPT_CHUNKS = 300_000


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ChunkTokenizer:
    """Ids of texts, batch by batch, remembering the chunks seen so far."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        symbols, end = _byte_of_symbol(), WORD_END.encode()

        def raw(token: str) -> bytes:
            body = token.removesuffix("</w>")
            return bytes(symbols[c] for c in body) + end * (body != token)

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        singles = [bytes([b]) for b in range(256)]
        order = [*singles, end[:2], end, *(b + end for b in singles), *(raw(a) + raw(b) for a, b in merges)]
        ranks = {token: rank for rank, token in reversed(list(enumerate(order)))}
        self.fast = tiktoken.Encoding("word_bpe", pat_str=f"[^{WORD_END}\n]+{WORD_END}|\n",
                                      mergeable_ranks=ranks, special_tokens={})
        self.id_of_rank = np.zeros(len(order), np.uint32)
        for token, number in model["vocab"].items():
            if "<|" not in token or len(token) < 5:
                self.id_of_rank[ranks[raw(token)]] = number
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each chunk, and all ids."""
        plain = np.fromiter((PLAIN.fullmatch(c) is not None and "<|" not in c for c in chunks), bool, len(chunks))
        text = "\n".join(c if ok else "" for c, ok in zip(chunks, plain, strict=True)).lower() + "\n"
        ranks = np.asarray(self.fast.encode_to_numpy(PIECES.sub(r"\g<0>" + WORD_END, text)), np.int64)
        breaks = ranks == 10
        count = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        ids = self.id_of_rank[ranks[~breaks]]
        if not plain.all():
            rest = np.flatnonzero(~plain)
            other = [e.ids for e in self.exact.encode_batch([chunks[i] for i in rest], add_special_tokens=False)]
            at = np.concatenate([[0], np.cumsum(count)])[rest]
            sizes = np.array([len(x) for x in other])
            ids = np.insert(ids, np.repeat(at, sizes), np.array([i for x in other for i in x], np.uint32))
            count[rest] = sizes
        return count, ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin (and the end)."""
        words = split_words(texts)
        hashes = word_hashes(words)
        distinct, sample, index = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_CHUNKS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            self._learn(distinct[new], words, sample[new], at[new])
            at = np.searchsorted(self.hashes, distinct)
        count = self.count[at][index]
        ends = np.cumsum(count)
        shift = self.first[at][index] - (ends - count)
        ids = self.ids[np.repeat(shift, count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[words.bounds]

    def _learn(self, hashes: np.ndarray, words: Words, sample: np.ndarray, at: np.ndarray) -> None:
        data = words.data.tobytes()
        spans = zip(words.starts[sample].tolist(), words.ends[sample].tolist(), strict=True)
        count, ids = self._encode([data[a:b].decode("utf-8", "replace") for a, b in spans])
        first = len(self.ids) + np.cumsum(count) - count
        self.hashes, self.first = np.insert(self.hashes, at, hashes), np.insert(self.first, at, first)
        self.count, self.ids = np.insert(self.count, at, count), np.concatenate([self.ids, ids])


@lru_cache(maxsize=1)
def tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer for each Python worker."""
    return ChunkTokenizer(path)
