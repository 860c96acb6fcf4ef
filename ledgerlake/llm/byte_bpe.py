"""Byte-level BPE as a streaming transducer, and its way back to text.

A merge near the end of what has been read may still be undone by what follows.
How far that reaches is a property of the merge list: a token is only taken
apart by a merge of higher priority to its right, that one only by a still higher
one, and so on.  The longest such chain is the sufficient lookahead.  Tokens
further than that from the end of the window are stable and leave at once, so the
encoder never holds more than one window of a word, however long the word is.

Most words repeat.  The ids of short chunks are therefore kept, up to a bound,
and a text is mostly put together from them.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.words import slices

#: Words as byte-level vocabularies split them: contractions, then letters, digits or symbols with a space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode's white space.  A word never goes on where white space follows something else, so texts fall into chunks there.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CUT = re.compile(f"[^{SPACE}](?=[{SPACE}])")
#: Characters of a text, bytes of a word and ids that are handled at once; none of them limits what is handled.
TEXT_BLOCK, WORD_BLOCK, ID_BLOCK = 1 << 20, 1 << 8, 1 << 18
#: Longest text (in characters) whose ids are kept, and how many texts at least once they are that many.
KEPT_LENGTH, KEPT_TEXTS = 48, 150_000
#: Stands for a pair that doesn't merge.
NEVER = 1 << 30


def symbol_bytes() -> dict[str, int]:
    """The vocabulary writes printable bytes as themselves and the others, in order, as U+0100 and on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that decide whether it stays, for merges in order of priority."""
    inside: dict[bytes, int] = {}  # how far a token's making looks beyond its end
    after: dict[bytes, int] = {}  # how far the merges look that a token begins
    for left, right in merges:
        reach = max(inside.get(right, 0), after.get(right, 0))
        inside[left + right] = reach
        after[left] = max(after.get(left, 0), len(right) + reach)
    return max([0, *inside.values(), *after.values()])


class _Kept(dict):
    """Ids of texts, worked out when first asked for; those in use stay while others make room."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_TEXTS:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary file, without truncation or padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, symbols = spec["model"], symbol_bytes()
        raw = {token: bytes(map(symbols.__getitem__, token)) for token in model["vocab"]}
        merges = [tuple(raw[t] for t in (m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        # Inside, a token is its place in the order of merges, after the single bytes.
        order = {bytes([b]): b for b in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(merges)}
        self.length = [len(token) for token in order]
        self.pairs = {(order[a], order[b]): order[a + b] for a, b in reversed(merges)}
        own = {raw[token]: number for token, number in model["vocab"].items()}
        self.id_of = [own[token].to_bytes(4, "little") for token in order]
        self.whole = {t["content"]: t["id"] for t in spec["added_tokens"]}  # stand for themselves wherever they occur
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.between = re.compile("|".join(map(re.escape, sorted(self.whole, key=len, reverse=True))) or r"(?!)")
        self.words = _Kept(lambda word: b"".join(self.id_of[t] for tokens in self.stream(word.encode()) for t in tokens))
        self.chunks = _Kept(lambda chunk: b"".join(self.words[word[0]] for word in WORDS.finditer(chunk)))

        texts = {number: token for token, number in own.items()} | {number: text.encode() for text, number in self.whole.items()}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.size = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.size) - self.size

    def _merged(self, window: bytes) -> list[int]:
        """Tokens of a window, merging by priority and then from the left."""
        find, tokens = self.pairs.get, list(window)
        merges = [find(pair, NEVER) for pair in zip(tokens, tokens[1:], strict=False)]
        while merges and (token := min(merges)) < NEVER:
            i = merges.index(token)
            tokens[i: i + 2] = [token]
            del merges[i]
            if i:
                merges[i - 1] = find((tokens[i - 1], token), NEVER)
            if i < len(merges):
                merges[i] = find((token, tokens[i + 1]), NEVER)
        return tokens

    def stream(self, word: bytes, block: int = WORD_BLOCK) -> Iterator[list[int]]:
        """Tokens of one word, as soon as nothing that follows can change them.

        ``block`` must be no shorter than the longest token.
        """
        at = 0
        while True:
            window = word[at: at + block + self.lookahead]
            tokens = self._merged(window)
            if at + len(window) == len(word):
                yield tokens
                return
            ends = np.cumsum([self.length[t] for t in tokens])
            stable = int(np.searchsorted(ends, len(window) - self.lookahead, side="right"))
            yield tokens[:stable]
            at += int(ends[stable - 1])

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned little-endian 32-bit integers."""
        out, at = [], 0
        for found in [*self.between.finditer(text), None]:
            end = found.start() if found else len(text)
            while at < end:
                cut = CUT.search(text, at + TEXT_BLOCK, end) if end - at > TEXT_BLOCK else None
                stop = cut.end() if cut else end
                out += map(self.chunks.__getitem__, CHUNKS.findall(text, at, stop))
                at = stop
            if found:
                out.append(self.whole[found[0]].to_bytes(4, "little"))
                at = found.end()
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids: bytes turn into characters as soon as a character is whole, and broken ones into U+FFFD."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        numbers = np.frombuffer(ids, "<u4")
        for low in range(0, len(numbers), ID_BLOCK):
            block = numbers[low: low + ID_BLOCK]
            size = self.size[block]
            shift = self.start[block] - (np.cumsum(size) - size)
            out.append(reader.decode(self.bytes[np.repeat(shift, size) + np.arange(size.sum())].tobytes()))
        return "".join([*out, reader.decode(b"", final=True)])


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each Python worker."""
    return ByteBpe(path)


def _mapped(df: DataFrame, source: str, keep: tuple[str, ...], added: str, work) -> DataFrame:
    """The columns ``keep`` of every row, then what ``work`` makes of the column ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_source", 4 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *work(batch.column("_source").to_pylist())],
                                             [*keep, *(c.split()[0] for c in added.split(", "))])

    fields = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)
    return df.select(*keep, df[source].alias("_source")).mapInArrow(run, fields + added)


def encode_texts(docs: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and ``ids``, the token ids of its text as little-endian 32-bit integers.

    A null text counts as empty and has no ids.  ``path`` is the vocabulary file,
    which every machine needs.
    """
    return _mapped(docs, "text", keep, "ids binary", lambda texts: [
        pa.array([byte_bpe(path).encode(t or "") for t in texts], pa.binary())])


def decode_ids(tokens: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and ``text``, what its ``ids`` stand for; null ids give an empty text."""
    return _mapped(tokens, "ids", keep, "text string", lambda ids: [
        pa.array([byte_bpe(path).decode(i or b"") for i in ids], pa.string())])


def encode_and_decode(docs: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Both at once: ``ids`` of every text and ``decoded``, the text that they give back."""

    def work(texts: list[str | None]) -> list[pa.Array]:
        ids = [byte_bpe(path).encode(t or "") for t in texts]
        return [pa.array(ids, pa.binary()), pa.array([byte_bpe(path).decode(i) for i in ids], pa.string())]

    return _mapped(docs, "text", keep, "ids binary, decoded string", work)
