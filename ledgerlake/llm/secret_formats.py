"""Secrets in texts: known patterns, and strings whose format looks like theirs.

The patterns find labelled credentials.  From their formats a prefix tree is
grown and states that are statistically compatible are merged, which leaves a
small probabilistic automaton for each kind.  Every other string of credential
characters is then scored by how much likelier its format is under an automaton
than among ordinary strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import Words, slices, split_words, text_bytes

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16

#: Characters of a credential; everything else separates candidates.
SPECIALS = b"+/_.=-"
CREDENTIAL = np.full(256, 32, np.uint8)
for _c in b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + SPECIALS:
    CREDENTIAL[_c] = _c
#: Bits of what a letter or digit is: digit, a-f, g-z, A-F, G-Z.
SORT = np.zeros(256, np.uint8)
SORT[48:58], SORT[97:103], SORT[103:123], SORT[65:71], SORT[71:91] = 1, 2, 4, 8, 16
SYMBOLS = 32 + len(SPECIALS)

#: A candidate is a secret if its format is this many times likelier under an automaton.
LEAST_RATIO = 1_000.0
#: Documents to learn from, and strings of each kind among them, at most about.
SAMPLE_ROWS, SAMPLE_STRINGS = 20_000, 5_000
UNSEEN = -14.0


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the matches of each kind's pattern, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def formats(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The format symbols of the picked strings one after another, and where each begins (and the end).

    A letter or digit stands for all sorts of characters in its run of letters
    and digits, a special character for itself.
    """
    starts, sizes = words.starts[picked], words.ends[picked] - words.starts[picked]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    chars = words.data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
    sort = SORT[chars]
    special = np.zeros(256, np.uint8)
    special[list(SPECIALS)] = 32 + np.arange(len(SPECIALS))
    edge = np.zeros(len(chars), bool)
    edge[bounds[:-1]] = True
    edge |= sort == 0
    edge[1:] |= sort[:-1] == 0
    runs = np.flatnonzero(edge)
    joined = np.bitwise_or.reduceat(sort, runs) if len(runs) else sort
    return np.where(sort == 0, special[chars], np.repeat(joined, np.diff(np.append(runs, len(chars))))), bounds


@dataclass
class Automaton:
    step: np.ndarray  # next state for each state and symbol; the last state takes what was never seen
    chance: np.ndarray  # log probability of each symbol, and of the end, in each state

    def likelihood(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log likelihood of each string."""
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        state, out = np.zeros(len(size), np.int64), np.zeros(len(size))
        for k in range(int(size.max(initial=0))):
            on = order[: np.searchsorted(-size[order], -k, side="left")]
            symbol = symbols[bounds[on] + k]
            out[on] += self.chance[state[on], symbol]
            state[on] = self.step[state[on], symbol]
        return out + self.chance[state, SYMBOLS]


def _table(states: list[tuple[dict[int, int], dict[int, int], int]]) -> Automaton:
    """From (next state by symbol, number by symbol, number of ends) of each state."""
    step = np.full((len(states) + 1, SYMBOLS), len(states))
    chance = np.full((len(states) + 1, SYMBOLS + 1), UNSEEN)
    for i, (targets, n, ends) in enumerate(states):
        total = sum(n.values()) + ends
        for symbol, target in targets.items():
            step[i, symbol], chance[i, symbol] = target, np.log(n[symbol] / total)
        if ends:
            chance[i, SYMBOLS] = np.log(ends / total)
    return Automaton(step, chance)


def infer_automaton(strings: list[bytes], alpha: float = 0.05) -> Automaton:
    """Merge compatible states of the strings' prefix tree (strings of format symbols).

    Two states are compatible if the frequencies of their ends and symbols, and
    those of the states that follow, differ by no more than chance allows.
    """
    targets: list[dict[int, int]] = [{}]
    numbers: list[dict[int, int]] = [{}]
    ends = [0]
    for string in strings:
        state = 0
        for symbol in string:
            if symbol not in targets[state]:
                targets[state][symbol] = len(targets)
                targets.append({})
                numbers.append({})
                ends.append(0)
            numbers[state][symbol] = numbers[state].get(symbol, 0) + 1
            state = targets[state][symbol]
        ends[state] += 1
    bound = np.sqrt(0.5 * np.log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(numbers[a].values()) + ends[a], sum(numbers[b].values()) + ends[b]
            allowed = bound * (n**-0.5 + m**-0.5)
            if abs(ends[a] / n - ends[b] / m) > allowed:
                return False
            for symbol in targets[a].keys() | targets[b].keys():
                if abs(numbers[a].get(symbol, 0) / n - numbers[b].get(symbol, 0) / m) > allowed:
                    return False
                if symbol in targets[a] and symbol in targets[b]:
                    pairs.append((targets[a][symbol], targets[b][symbol]))
        return True

    def fold(into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            ends[into] += ends[tree]
            for symbol, target in targets[tree].items():
                numbers[into][symbol] = numbers[into].get(symbol, 0) + numbers[tree][symbol]
                if symbol in targets[into]:
                    pairs.append((targets[into][symbol], target))
                else:
                    targets[into][symbol] = target

    kept = [0]
    while True:
        fringe = [(s, x, t) for s in kept for x, t in targets[s].items() if t not in kept]
        if not fringe:
            break
        source, symbol, state = max(fringe, key=lambda f: (numbers[f[0]][f[1]], -f[2]))
        for other in kept:
            if compatible(other, state):
                targets[source][symbol] = other
                fold(other, state)
                break
        else:
            kept.append(state)
    place = {state: i for i, state in enumerate(kept)}
    return _table([({x: place[t] for x, t in targets[s].items()}, numbers[s], ends[s]) for s in kept])


def usual_formats(symbols: np.ndarray, bounds: np.ndarray) -> Automaton:
    """What ordinary strings look like: each symbol, and the end, given the one before."""
    n = np.full((SYMBOLS + 1, SYMBOLS + 1), 0.01)
    after = np.append(symbols, SYMBOLS)[1:].astype(np.int64)
    after[bounds[1:] - 1] = SYMBOLS
    np.add.at(n, (symbols, after), 1)
    np.add.at(n[SYMBOLS], symbols[bounds[:-1]], 1)
    chance = np.log(n / n.sum(axis=1, keepdims=True))
    order = [SYMBOLS, *range(SYMBOLS)]  # state 0 is the beginning
    return Automaton(np.tile(np.arange(1, SYMBOLS + 1), (SYMBOLS + 1, 1)), chance[order])


@dataclass
class SecretFormats:
    kinds: list[int]
    automata: list[Automaton]
    usual: Automaton | None

    def judge(self, words: Words, picked: np.ndarray) -> np.ndarray:
        """The likeliest kind of each picked string, or -1 for an ordinary one."""
        if not self.kinds or not len(picked):
            return np.full(len(picked), -1)
        symbols, bounds = formats(words, picked)
        scores = np.stack([a.likelihood(symbols, bounds) for a in self.automata])
        best = scores.argmax(axis=0)
        return np.where(scores.max(axis=0) - self.usual.likelihood(symbols, bounds) >= np.log(LEAST_RATIO), np.array(self.kinds)[best], -1)


def candidates(words: Words) -> np.ndarray:
    """The strings as long as a labelled value must be; their format alone decides."""
    return np.flatnonzero(words.ends - words.starts >= LEAST_VALUE)


def learn_formats(docs: DataFrame) -> SecretFormats:
    """Automata from the known secrets in a sample of the documents; none where there are no secrets."""
    texts = docs.where("text is not null").select("text")
    rate = SAMPLE_ROWS / max(1, texts.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(k, t[a:b] if k else ASSIGN.match(t, a)[1]) for t in batch.column("text").to_pylist() for a, k, b in known_secrets(t)]
            known = {s for _, s in found}
            plain = split_words(batch.column("text"), CREDENTIAL)
            data = plain.data.tobytes()
            other = {data[plain.starts[i]: plain.ends[i]].decode() for i in candidates(plain)}
            found += [(-1, s) for s in other if not any(s.endswith(x) or x in s for x in known)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([s for _, s in found], pa.string())], ["kind", "string"])

    rows = (texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate * 1_000_000).mapInArrow(read, "kind int, string string")
            .distinct())
    kinds, automata, usual = [], [], None
    for kind in (-1, *range(len(KINDS))):
        strings = rows.where(F.col("kind") == kind).orderBy(F.xxhash64("string"), "string").limit(SAMPLE_STRINGS).toArrow().column("string")
        if not len(strings):
            continue
        words = split_words(strings, CREDENTIAL)
        symbols, bounds = formats(words, np.arange(len(words.starts)))
        if kind < 0:
            usual = usual_formats(symbols, bounds)
        else:
            raw = symbols.astype(np.uint8).tobytes()
            kinds.append(kind)
            automata.append(infer_automaton([raw[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]))
    if usual is None:
        usual = usual_formats(np.zeros(0, np.int64), np.zeros(1, np.int64))
    return SecretFormats(kinds, automata, usual)


def find_secrets(docs: DataFrame, learned: SecretFormats) -> DataFrame:
    """doc_id and the secrets of every document, by start, then kind.

    ``secrets`` holds kind, start and end (code points, end exclusive) and
    ``known``: whether a pattern found it; the others are strings of a secret's
    format that touch no known one.  Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            known = [known_secrets(t) if t else [] for t in batch.column("text").to_pylist()]
            words = split_words(batch.column("text"), CREDENTIAL)
            picked = candidates(words)
            kind = learned.judge(words, picked)
            picked, kind = picked[kind >= 0], kind[kind >= 0]
            text = words.text_index()[picked]
            points = np.concatenate([[0], np.cumsum((text_bytes(batch.column("text"))[0] & 0xC0) != 0x80)])
            begin = points[words.offsets[text]]
            more = zip(text.tolist(), (points[words.starts[picked]] - begin).tolist(), kind.tolist(), (points[words.ends[picked]] - begin).tolist(), strict=True)
            rows = [[(*s, True) for s in spans] for spans in known]
            for i, start, k, end in more:
                if all(end <= a or b <= start for a, _, b in known[i]):
                    rows[i].append((start, k, end, False))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [[{"kind": KINDS[k], "start": a, "end": b, "known": x} for a, k, b, x in sorted(r)] for r in rows], secrets)], ["doc_id", "secrets"])

    secrets = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())]))
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, secrets array<struct<kind: string, start: long, end: long, known: boolean>>")
