"""Line, passage and near-copy deduplication against plain Python over made-up and real texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import jaccard_join
from ledgerlake.llm.components import component_labels
from ledgerlake.llm.jaccard_join import keep_one_of_each, near_copies
from ledgerlake.llm.line_runs import LineRuns, drop_repeated_lines
from ledgerlake.llm.repeated_passages import remove_repeated_passages
from ledgerlake.sources.tables import Warehouse

SPACE = " \t\n\x0b\x0c\r"
LOW = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_texts(n: int, seed: int) -> list[str | None]:
    """Made-up texts: random words with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(words, k=60)) for _ in range(3)]
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "two words", "É É É É É É", "é é é é é é"]
    while len(texts) < n:
        own = rng.choices(words, k=rng.choice([3, 12, 80, 200]))
        texts.append(" ".join(own[:40]) + "\n" + rng.choice(["", *shared]) + "\n" + " ".join(own[40:]))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = WORD.findall(texts[-1] or "")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def expected_lines(docs):
    def key(line):
        return line.strip(SPACE).translate(LOW)

    owners = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                owners[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(owners.get(key(x), {i})) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_lines_stay_in_their_first_document(make_docs, sample, batches):
    texts = ["First line of all\n  FIRST LINE OF ALL\t\nshort", "first line of all\r\nshort\nÀ la carte menu", "à la carte menu\nÀ LA CARTE MENU", None, ""]
    docs = make_docs([*texts, *(r.text for r in sample.orderBy("doc_id").collect())])
    rows = drop_repeated_lines(docs, batches=batches, fanout=2).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert len(rows) == len(found) and found == expected_lines([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_tables_of_lines(spark, make_docs):
    assert drop_repeated_lines(make_docs([])).collect() == []
    docs = make_docs([(None, "a line without id"), (1, "a line without id"), (2, "a line without id"), (2, "a line without id"), (2, "other text here")])
    docs = docs.withColumn("n_lines", F.lit("clash")).withColumn("dropped", F.lit(7)).withColumn("k1", F.lit(None).cast("int"))
    rows = drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.dropped) for r in rows) == [
        (0, "a line without id", 7), (1, "a line without id", 7), (2, "", 7), (2, "", 7), (2, "other text here", 7)]


def expected_passages(docs, size):
    texts = [(i, WORD.findall(t or "")) for i, t in docs]
    places = Counter(tuple(w[k: k + size]) for _, w in texts for k in range(len(w) - size + 1))
    out = []
    for i, w in texts:
        gone = {k + j for k in range(len(w) - size + 1) if places[tuple(w[k: k + size])] > 1 for j in range(size)}
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [2, 7, 35])
def test_repeated_passages_go_everywhere(make_docs, size):
    texts = made_texts(150, size) + ["again " * 90, "x y " * 50 + "end", "Sameword " * 3]
    docs = make_docs(texts)
    rows = remove_repeated_passages(docs, size).collect()
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in rows), key=str) == expected_passages(list(enumerate(texts)), size)


def test_odd_tables_of_passages(make_docs):
    assert remove_repeated_passages(make_docs([])).collect() == []
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "c d e f")]
    docs = make_docs(rows).withColumn("row", F.lit(1)).withColumn("hash", F.lit("x"))
    found = remove_repeated_passages(docs, 3)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(r.text for r in found.collect()) == ["", "", "", "c d e f"]


def shingles(text):
    words = WORD.findall((text or "").translate(LOW))
    return {tuple(words[k: k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def expected_groups(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("seed", "cell"), [(1, 128), (2, 4)])
def test_near_copies_equal_all_pairs(make_docs, monkeypatch, seed, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    monkeypatch.setattr(jaccard_join, "PAIRED", cell // 2)  # small values bring in regions and cells
    texts = made_texts(250, seed)
    rows = near_copies(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_groups(list(enumerate(texts)))


def test_similarity_of_exactly_four_fifths_links(make_docs):
    words = [f"v{i}" for i in range(30)]
    # 12 words have 8 shingles, 14 words 10: eight of ten are shared.  13 and 17 words: 9 of 13.
    texts = [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[13:26]), " ".join(words[13:30])]
    assert {r.doc_id: r.component_id for r in near_copies(make_docs(texts)).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_one_document_stays_of_each_group(make_docs):
    text = " ".join(f"v{i}" for i in range(50))
    docs = make_docs([(5, text), (3, text + " more"), (9, text.upper()), (4, None), (6, ""), (None, text), (7, "alone here")])
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [3, 4, 6, 7]
    assert keep_one_of_each(make_docs([])).collect() == []


def test_one_row_stays_of_near_copies_with_missing_or_shared_ids(make_docs):
    one, two, three = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    docs = make_docs([(None, one), (None, one + " more"), (None, one), (None, "alone here"), (None, None), (None, None),
                      (1, two), (2, two + " more"), (2, "another text"), (8, three), (8, three), (8, three + " more")]).withColumn("id", F.lit("clash"))
    rows = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    first = [r for r in rows if r[0] is None and (r[1] or "").startswith("a0")]
    last = [r for r in rows if r[0] == 8]
    assert len(first) == len(last) == 1
    assert sorted((r for r in rows if r not in first + last), key=str) == sorted(
        [(None, "alone here"), (None, None), (None, None), (1, two), (2, "another text")], key=str)


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(3).permutation(60).tolist()
    links = [(order[i], order[i + 1]) for i in range(59) if i != 30]
    rows = component_labels(spark.createDataFrame(links, "a long, b long")).collect()
    left, right = min(order[:31]), min(order[31:])
    assert {r.node: r.component for r in rows} == {n: left if n in order[:31] else right for n in order}


def test_line_keys_and_text_hashes_are_computed_once(make_docs):
    docs = make_docs(["  123456789 \t\n À la carte\r\nend", "123456789\nà la carte", "à LA CARTE\n 123456789", None]).select("doc_id", "text")
    plan = LineRuns(docs)._lines(docs)._jdf.queryExecution().executedPlan().toString()
    per_line, per_text = plan.split("Generate posexplode")
    assert per_line.count("translate(") == 1 and "xxhash64(text" not in per_line and "xxhash64(text" in per_text
    # Nine characters between white space are too short to drop; ten are enough, also with accents.
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {
        0: "  123456789 \t\n À la carte\r\nend", 1: "123456789\nà la carte", 2: " 123456789", 3: ""}


def test_a_batch_splits_its_texts_once(make_docs, monkeypatch):
    plans = []
    replace, write = Warehouse.replace, LineRuns._write

    def noted(function):
        def call(self, rows, *names):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return function(self, rows, *names)
        return call

    monkeypatch.setattr(Warehouse, "replace", noted(replace))
    monkeypatch.setattr(LineRuns, "_write", noted(write))
    runs = LineRuns(make_docs([]))
    found = [runs.add(make_docs(batch)).collect() for batch in (
        [(1, "a line of text\nanother line"), (None, "another line"), (2, "A LINE OF TEXT")], [(3, "another line\nown words only"), (4, None)])]
    runs.close()
    assert [[(r.doc_id, r.dropped) for r in rows] for rows in found] == [[(2, [0])], [(3, [0])]]
    assert sum(text.count("Generate posexplode") for text in plans) == 2


def test_batches_join_sorted_runs_where_they_lie(spark, make_docs, monkeypatch):
    plans = []
    write = LineRuns._write

    def noted(self, keys):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        return write(self, keys)

    monkeypatch.setattr(LineRuns, "_write", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = LineRuns(make_docs([]))
        for batch in range(4):
            runs.add(make_docs([(10 * batch + i, f"a line of text {i}\nnumber {batch} of them {i}") for i in range(5)]))
        assert runs.levels == [[f"{runs.name}_4", f"{runs.name}_5"], [f"{runs.name}_3"]]
        runs.close()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The third table written is the compaction of the first two, which joins nothing.
    assert [text.count("Bucketed: true") for text in plans] == [0, 1, 0, 1, 2]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith(runs.name)]
