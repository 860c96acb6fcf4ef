"""Collocations and ranked search against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import bit_filters, phrase_mining, ranked_search
from ledgerlake.llm.phrase_mining import collocations, frequent_phrases
from ledgerlake.llm.ranked_search import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id int, text string"


def brute_collocations(docs, support: int, most: int) -> list[tuple]:
    words, found, out = Counter(), defaultdict(Counter), []
    for r in docs.select("text", "lang").collect():
        for piece in re.split("[.,;:!?\n-\r]", (r.text or "").translate(LOWER)):
            own = re.findall("[^ \t]+", piece)
            words[r.lang or "und"] += len(own)
            for k in range(1, 6):
                found[r.lang or "und"].update(tuple(own[i: i + k]) for i in range(len(own) - k + 1))
    for lang, counts in found.items():
        known = {p: a for p, a in counts.items() if a >= support}
        hidden = {p[i: i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if known[p[i: i + k]] <= a}
        rows = []
        for p, a in known.items():
            if len(p) > 1 and p not in hidden:
                score, k = min((1000 * a * words[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("shard", [8_000_000, 400])
def test_collocations_equal_a_full_count(make_docs, monkeypatch, shard):
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", shard)
    rng = random.Random(1)
    common = ["New York City", "new  york\tcity is", "of the", "ação à vista", "x"]
    texts = [" ".join(rng.choice([*common, *"abcdefg", "a, b.", "the!\n"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    docs = make_docs([*texts, None, "", texts[0], texts[0]])
    docs = docs.union(make_docs(texts[:40], lang=None)).union(make_docs(["only once"], lang="xx")).withColumn("phrase", F.lit("clash"))
    got = sorted(map(tuple, collocations(docs, support=12, most=25).collect()))
    assert got == brute_collocations(docs, 12, 25) and {r[0] for r in got} == {"en", "und"}


def test_collocations_of_real_and_of_no_documents(sample, make_docs):
    assert sorted(map(tuple, collocations(sample, support=20).collect())) == brute_collocations(sample, 20, 2000)
    phrases, sizes = frequent_phrases(make_docs([]))
    assert phrases.count() == sizes.count() == 0


def test_only_frequent_phrases_are_counted_in_a_corpus_of_many_shards(make_docs, monkeypatch):
    filters, count = [], phrase_mining._counted

    def counted(docs, sizes, inner, frequent, wanted):
        filters.append(wanted)
        return count(docs, sizes, inner, frequent, wanted)

    monkeypatch.setattr(phrase_mining, "_counted", counted)
    monkeypatch.setattr(phrase_mining, "SHARD_WORDS", 100)
    rng = random.Random(3)
    texts = [" ".join(["new york city", *(f"w{rng.randint(0, 60)}" for _ in range(150))]) for _ in range(40)]
    phrases, _ = frequent_phrases(make_docs(texts).repartition(40), support=20)
    found = Counter(r["size"] for r in phrases.collect())
    assert [int(np.bitwise_count(f).sum()) for f in filters[1:]] == [found[2], found[3] + found[4] + found[5]] == [2, 1]


@pytest.mark.parametrize("support", [3, 255, 700])
def test_a_filter_of_frequent_keys_adds_up_all_parts(spark, support):
    def part(batches):
        counters = bit_filters.new_counters()
        for batch in batches:
            for i in batch.column("id").to_pylist():
                bit_filters.add_keys(counters, np.repeat(np.array([5, 7, 1 << 20], np.uint64) << np.uint64(40), [support, support // 3 + 1, (support - 1) // 3 if i else 0]))
        yield from bit_filters.counter_blocks(counters)

    table = bit_filters.frequency_filter(spark.range(0, 3, 1, 3).mapInArrow(part, bit_filters.COUNTER_BLOCKS), support)
    assert bit_filters.passes(table, np.array([5, 7, 1 << 20, 9], np.uint64) << np.uint64(40)).tolist() == [True, True, False, False]


def brute_search(docs, items, best: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    own = [(r.doc_id, Counter(terms(r.text))) for r in docs.select("doc_id", "text").collect()]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    df, wanted, out = Counter(t for _, c in own for t in c), defaultdict(set), []
    for r in items.collect():
        wanted[r.item_id] |= set(terms(r.text))
    for item, words in wanted.items():
        scores = []
        for doc, c in own:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            scores.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:best])]
    return sorted(out, key=str)


@pytest.mark.parametrize(("docs_at_once", "items_at_once"), [(8192, 256), (7, 3)])
def test_search_equals_scoring_every_document(spark, make_docs, monkeypatch, docs_at_once, items_at_once):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", docs_at_once)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", items_at_once)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Às", "naïve", "x-ray", "THE"]
    texts = [" ".join(words[min(int(rng.expovariate(0.1)), 63)] for _ in range(rng.randint(0, 80))) for _ in range(150)]
    docs = make_docs([*texts, None, "", texts[3], "?!"]).withColumn("item_id", F.col("doc_id") * 2)
    items = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:8])] + [(20, None), (21, "!"), (22, "unheard"), (5, "w1 w2 w50"), (None, "w3 w4")], ITEMS)
    got = sorted(map(tuple, search(docs, items, best=10).collect()), key=str)
    assert got == brute_search(docs, items, 10)


def test_search_without_documents_or_items(spark, make_docs):
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert search(make_docs([]), items).count() == 0
    assert search(make_docs(["a b"]), items.limit(0)).count() == 0
    assert search(make_docs([None, ""]), items).count() == 0
