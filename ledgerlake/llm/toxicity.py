"""Toxic spans and document scores from a linear-chain conditional random field.

Words and word beginnings that mark documents labelled toxic become evidence, and
words with evidence in such documents are the labelled tokens the field learns
from: a chain of two states, clean and toxic.  Forward-backward marginals say how
likely each word is toxic in its context; their sum over a document, calibrated
on the labels, is its score.

Most words carry no evidence.  A run of them multiplies the chain by a power of
one 2x2 matrix, which has a closed form, so the passes visit only words that do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import LETTERS, Words, mix, slices, split_words, word_hashes

#: Labelled documents of each class to learn from, as expected from their hashes.
SAMPLE_ROWS = 4_000
#: Bytes of the word beginnings that may be evidence besides the whole word.
BEGINNINGS = (4, 5, 6)
#: Evidence is in this many toxic documents of the sample at least, with this log-odds ratio at least.
LEAST_DOCUMENTS, LEAST_EVIDENCE, MOST_EVIDENCE = 5, 2.5, 6.0
MOST_EVIDENCE_WORDS = 50_000
SEGMENT = 64
FLAG_BITS = 22


def features(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; a shorter word gives its own again."""
    out = [word_hashes(words)]
    for n in BEGINNINGS:
        ends = np.minimum(words.ends, words.starts + n)
        out.append(mix(word_hashes(Words(words.data, words.offsets, words.starts, ends, words.bounds)) + np.uint64(n)))
    return out


@dataclass
class ToxicTagger:
    keys: np.ndarray  # sorted hashes of words and beginnings that are evidence
    weights: np.ndarray
    edges: np.ndarray  # 2x2 log potentials from state to state
    bias: float  # of the toxic state at any word
    slope: float  # for each unit of evidence
    intercept: float = 0.0  # of the document score
    gain: float = 1.0

    def __post_init__(self):
        self.flags = np.zeros(1 << FLAG_BITS, bool)
        self.flags[self.keys >> np.uint64(64 - FLAG_BITS)] = True

    def evidence(self, words: Words) -> np.ndarray:
        """The strongest evidence at each word, 0 for none."""
        out = np.zeros(len(words.starts))
        if len(self.keys):
            for h in features(words):
                at = np.flatnonzero(self.flags[h >> np.uint64(64 - FLAG_BITS)])
                slot = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
                at, slot = at[self.keys[slot] == h[at]], slot[self.keys[slot] == h[at]]
                out[at] = np.maximum(out[at], self.weights[slot])
        return out

    def marginals(self, evidence: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words with evidence and how likely each is toxic, over all texts of ``bounds`` at once."""
        at = np.flatnonzero(evidence)
        first = np.searchsorted(at, bounds)
        n = np.diff(first)
        edge = np.exp(self.edges)
        plain = edge * np.array([1.0, np.exp(self.bias)])
        low, high = np.sort(np.linalg.eigvals(plain).real)
        lasting = (plain - low * np.eye(2)) / (high - low)

        def run(v: np.ndarray, gap: np.ndarray, backward: bool = False) -> np.ndarray:
            """v after ``gap`` words without evidence, up to a factor."""
            kept = v @ (lasting.T if backward else lasting)
            return kept + (low / high) ** gap[:, None] * (v - kept)

        potential = np.stack([np.ones(len(at)), np.exp(np.clip(self.bias + self.slope * evidence[at], -30, 30))], axis=1)
        forward, back = np.empty((len(at), 2)), np.empty((len(at), 2))
        rows = np.argsort(-n, kind="stable")
        deepest = int(n.max(initial=0))
        active = np.searchsorted(-n[rows], -np.arange(deepest), side="left")  # texts with more than k such words
        for k in range(deepest):
            text = rows[: active[k]]
            here = first[text] + k
            if k:
                v = run(forward[here - 1], at[here] - at[here - 1] - 1)
            else:  # a text begins in the clean state
                v = run(np.tile([1.0, 0.0], (len(text), 1)), at[here] - bounds[text])
            v = v @ edge * potential[here]
            forward[here] = v / v.sum(axis=1, keepdims=True)
        for k in range(deepest):
            text = rows[: active[k]]
            here = first[text + 1] - 1 - k
            if k:
                v = (potential[here + 1] * back[here + 1]) @ edge.T
                v = run(v, at[here + 1] - at[here] - 1, backward=True)
            else:
                v = run(np.ones((len(text), 2)), bounds[text + 1] - at[here] - 1, backward=True)
            back[here] = v / v.sum(axis=1, keepdims=True)
        both = forward * back
        return at, both[:, 1] / both.sum(axis=1)

    def amount(self, evidence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected toxic words of each text."""
        at, p = self.marginals(evidence, bounds)
        sums = np.concatenate([[0], np.cumsum(p)])[np.searchsorted(at, bounds)]
        return np.diff(sums)

    def score(self, amount: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.gain * np.log1p(amount), -30, 30)))


def fit_chain(evidence: np.ndarray, toxic: np.ndarray, steps: int = 120, rate: float = 0.1) -> tuple[np.ndarray, float, float]:
    """Edges, bias and slope that make the labelled segments (rows) likeliest, by gradient steps."""
    rows, n = np.unique(np.concatenate([evidence, toxic], axis=1), axis=0, return_counts=True)  # most have no evidence
    evidence, toxic = rows[:, :evidence.shape[1]], rows[:, evidence.shape[1]:].astype(int)
    theta = np.array([-1.0, -1.0, 0.0, -3.0, 1.0])  # edges 01, 10, 11, bias, slope
    mean, square = np.zeros(5), np.zeros(5)
    before = np.concatenate([np.zeros((len(toxic), 1), int), toxic[:, :-1]], axis=1)
    observed = np.array([n @ ((before == a) & (toxic == b)).sum(axis=1) for a, b in ((0, 1), (1, 0), (1, 1))]
                        + [n @ toxic.sum(axis=1), n @ (toxic * evidence).sum(axis=1)], float)
    for step in range(1, steps + 1):
        edge = np.exp(np.array([[0.0, theta[0]], [theta[1], theta[2]]]))
        node = np.exp(np.clip(theta[3] + theta[4] * evidence, -30, 30))
        alpha = np.empty((*evidence.shape, 2))
        v = np.tile([1.0, 0.0], (len(evidence), 1))
        for t in range(evidence.shape[1]):
            v = v @ edge
            v[:, 1] *= node[:, t]
            v /= v.sum(axis=1, keepdims=True)
            alpha[:, t] = v
        expected, beta = np.zeros(5), np.ones((len(evidence), 2))
        for t in range(evidence.shape[1] - 1, -1, -1):
            here = alpha[:, t] * beta
            p = here[:, 1] / here.sum(axis=1)
            expected[3] += n @ p
            expected[4] += n @ (p * evidence[:, t])
            after = beta * np.stack([np.ones(len(node)), node[:, t]], axis=1)
            last = alpha[:, t - 1] if t else np.tile([1.0, 0.0], (len(evidence), 1))
            pair = last[:, :, None] * edge * after[:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            expected[:3] += (n @ pair.reshape(-1, 4))[1:]
            beta = after @ edge.T
            beta /= beta.sum(axis=1, keepdims=True)
        slope = (observed - expected) / n.sum() - 0.001 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return np.array([[0.0, theta[0]], [theta[1], theta[2]]]), float(theta[3]), float(theta[4])


def fit_score(amount: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and gain of a logistic score, by Newton steps; each class is weighted to its true number."""
    x = np.stack([np.ones(len(amount)), np.log1p(amount)], axis=1)
    theta = np.zeros(2)
    weight = weight / weight.mean()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * theta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        theta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(theta[0]), float(theta[1])


def learn_tagger(docs: DataFrame, labels: DataFrame) -> ToxicTagger:
    """A tagger from a sample of the documents that ``labels`` (doc_id, toxic 0/1) covers.

    Without labelled documents of both classes nothing is evidence, and every
    document scores as the share of toxic labels has it.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text")
    once = (texts.select("doc_id", F.xxhash64("text").alias("version")).join(known, "doc_id")  # copies teach nothing new
            .groupBy("version").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in once.groupBy("toxic").count().collect()}
    total = np.array([sizes.get(0, 0), sizes.get(1, 0)], float)
    rates = np.minimum(1.0, SAMPLE_ROWS / np.maximum(total, 1))
    rate = F.when(F.col("toxic") == 1, float(rates[1])).otherwise(float(rates[0]))
    picked = once.where(F.pmod("version", F.lit(1_000_000)) < rate * 1_000_000).select("doc_id", "toxic")
    sample = texts.join(F.broadcast(picked), "doc_id")  # about twice SAMPLE_ROWS, however many documents there are

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS)
            for h in features(words):
                pairs = np.unique(np.stack([h, words.text_index().astype(np.uint64)], axis=1), axis=0)
                own = batch.column("toxic").to_numpy()[pairs[:, 1].astype(np.int64)]
                key, index = np.unique(pairs[:, 0], return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.bincount(index, own).astype(np.int64)),
                                                  pa.array(np.bincount(index, 1 - own).astype(np.int64))], ["key", "toxic", "clean"])

    n = np.maximum(total * rates, 1)
    odds = F.log((F.col("toxic") + 0.5) / float(n[1])) - F.log((F.col("clean") + 0.5) / float(n[0]))
    found = (sample.mapInArrow(count, "key long, toxic long, clean long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= LEAST_DOCUMENTS).select("key", odds.alias("odds")).where(F.col("odds") >= LEAST_EVIDENCE)
             .orderBy(F.desc("odds"), "key").limit(MOST_EVIDENCE_WORDS).toArrow())
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    weights = np.minimum(found.column("odds").to_numpy(), MOST_EVIDENCE)[order]
    tagger = ToxicTagger(keys[order], weights, np.zeros((2, 2)), 0.0, 0.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS)
            evidence = tagger.evidence(words)
            at = np.flatnonzero(evidence)
            cuts = np.searchsorted(at, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(words.counts()),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(at - words.bounds[words.text_index()[at]])),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(evidence[at]))], ["toxic", "n", "at", "evidence"])

    table = sample.mapInArrow(read, "toxic int, n long, at array<long>, evidence array<double>").toArrow()
    toxic, sizes = table.column("toxic").to_numpy(), table.column("n").to_numpy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    evidence = np.zeros(bounds[-1])
    for begin, at, e in zip(bounds.tolist(), table.column("at").to_pylist(), table.column("evidence").to_pylist(), strict=False):
        evidence[begin + np.array(at, int)] = e
    if len(np.unique(toxic)) == 2 and len(evidence):
        label = (evidence > 0) & np.repeat(toxic == 1, sizes)
        rest = (0, -len(evidence) % SEGMENT)  # the last segment is filled up with words that say nothing
        tagger.edges, tagger.bias, tagger.slope = fit_chain(np.pad(evidence, rest).reshape(-1, SEGMENT), np.pad(label, rest).reshape(-1, SEGMENT).astype(int))
    if len(toxic):
        tagger.intercept, tagger.gain = fit_score(tagger.amount(evidence, bounds), toxic, 1 / rates[toxic])
    return tagger


def tag_toxicity(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """doc_id, score (0 to 1) and the toxic words of every document.

    ``spans`` holds start and end (code points, end exclusive) of each word that
    is likelier toxic than not.  Null and empty texts have none and get the score
    of a text without evidence.
    """

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS)
            evidence = tagger.evidence(words)
            at, p = tagger.marginals(evidence, words.bounds)
            cuts = np.searchsorted(at, words.bounds)
            score = tagger.score(np.diff(np.concatenate([[0], np.cumsum(p)])[cuts]))
            at = at[p >= 0.5]
            cuts = np.searchsorted(at, words.bounds)
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            begin = points[words.offsets[words.text_index()[at]]]
            spans = pa.StructArray.from_arrays([pa.array((points[words.starts[at]] - begin).astype(np.int32)),
                                                pa.array((points[words.ends[at]] - begin).astype(np.int32))], ["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score),
                                              pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)], ["doc_id", "score", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tag, f"doc_id {key}, score double, spans array<struct<start: int, end: int>>")
