"""Contamination, languages, toxicity, secrets and fingerprints on small tables."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import EQUAL_WORDS, MASKS, WINDOW_WORDS, benchmark_overlaps, drop_contaminated
from ledgerlake.llm.language_filters import detect_language, drop_undetermined, fold, grams, learn_filters
from ledgerlake.llm.secret_formats import find_secrets, infer_automaton, known_secrets, learn_formats
from ledgerlake.llm.toxicity import ToxicTagger, learn_tagger, tag_toxicity
from ledgerlake.llm.winnowing import likeness, with_fingerprint, with_next_document
from ledgerlake.llm.words import LETTERS, split_words


def prose(n: int, seed: int, letters: str = "abcdefghij") -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(10, prose(40, 1)), (11, prose(25, 2)), (12, None), (13, "too short"), (14, prose(9, 3))], "item_id int, text string")


def test_passages_are_found_through_replaced_words(make_docs, benchmark):
    item = prose(40, 1).split()
    edited = [w if i % 7 else "OTHER" for i, w in enumerate(item)]
    texts = [prose(100, 9) + " " + prose(40, 1).upper() + "! " + prose(30, 8), " ".join(edited), " ".join(item[:20]), " ".join(item[:9]) + " " + prose(50, 7),
             prose(300, 6), None, "", "x, " + prose(9, 3) + "."]
    rows = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.n_equal) for r in benchmark_overlaps(make_docs(texts), benchmark).collect()}
    assert rows[0, 10] == (100, 40, 40) and rows[2, 10] == (0, 20, 20) and rows[7, 14] == (1, 9, 9)
    assert rows.keys() == {(0, 10), (1, 10), (2, 10), (7, 14)} and rows[1, 10][2] == 34
    assert sorted(r.doc_id for r in drop_contaminated(make_docs(texts), benchmark).collect()) == [3, 4, 5, 6]


def test_masks_fit_every_passage_that_counts():
    for size in range(8, WINDOW_WORDS + 1):
        for n in range(size - -(-size * EQUAL_WORDS // WINDOW_WORDS) + 1):
            for replaced in combinations(range(size), n):
                kept = "".join("0" if i in replaced else "1" for i in range(size))
                assert any(all(k >= m for k, m in zip(kept[at:], mask, strict=False)) for mask in MASKS for at in range(size - len(mask) + 1)), kept


def test_repeated_words_stay_fast(spark, make_docs):
    items = spark.createDataFrame([(1, "na " * 300)], "item_id int, text string")
    start = time.monotonic()
    assert [tuple(r)[:2] for r in benchmark_overlaps(make_docs(["na " * 4000, "no " * 50]), items).collect()] == [(0, 1)]
    assert time.monotonic() - start < 10


def test_only_the_contaminated_row_goes_among_shared_ids(make_docs, benchmark):
    leak, clean = prose(40, 1), prose(60, 50)
    docs = make_docs([(None, leak), (None, clean), (None, None), (1, clean), (1, leak), (2, leak)])
    rows = drop_contaminated(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted([(None, clean), (None, None), (1, clean)], key=str)


def test_no_benchmark_keeps_all(make_docs, benchmark):
    docs = make_docs(["a b c", None, prose(60, 1)]).withColumn("item_id", F.lit("clash")).withColumn("_leaked", F.lit(1))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(make_docs([]), benchmark).count() == 0


def test_languages_beyond_one_mask_and_a_very_long_text(spark, make_docs):
    letters = "abcdefghijklmnopqrstuvwxyz"
    made = {f"l{i}": letters[i % 26] + letters[i // 26] + letters[(7 * i) % 26] for i in range(70)}
    rows = [(f"{word} {word[::-1]}{word} " * 20, lang) for lang, word in made.items()]
    docs = spark.createDataFrame(rows, "text string, lang string")
    filters = learn_filters(docs)
    found = detect_language(docs, filters, keep=("lang",)).collect()
    assert len(filters.languages) == 70 and np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    long = make_docs([rows[0][0] * (50_000_000 // len(rows[0][0])), "..."]).withColumn("lang_pred", F.lit("clash"))
    assert [r.n for r in drop_undetermined(long, filters).selectExpr("length(text) n").collect()][0] > 49_000_000


def test_n_grams_do_not_depend_on_the_block_size():
    texts = pa.array(["Ab  c!", None, "", "x", "déjà vu, 12 Déjà", "  "])
    whole = [np.concatenate(x) for x in zip(*grams(texts), strict=True)]
    for block in (1, 2, 5):
        assert all((a == np.concatenate(b)).all() for a, b in zip(whole, zip(*grams(texts, block), strict=True), strict=True))
    assert {int(g).to_bytes(4, "little") for g in whole[0][whole[1] == 0]} == {b"ab c", b"b c "}


def test_languages_of_held_out_documents(sample):
    held_out = fold("doc_id", 4) == 2
    rows = detect_language(sample.where(held_out), learn_filters(sample.where(~held_out)), keep=("doc_id", "lang")).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(make_docs, sample):
    docs = make_docs([None, "", "12 345 !?", "日本", "the", "123 ß"])
    filters = learn_filters(sample)
    assert {r.doc_id: r.lang_pred == "und" for r in detect_language(docs, filters).collect()} == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}
    assert sorted(r.doc_id for r in drop_undetermined(docs, filters).collect()) == [3, 4, 5]
    nothing = learn_filters(docs.limit(0))
    assert {r.lang_pred for r in detect_language(docs, nothing).collect()} == {"und"}


def test_marginals_equal_a_plain_forward_backward_pass():
    tagger = ToxicTagger(np.zeros(0, np.uint64), np.zeros(0), np.array([[0.0, -1.2], [-0.3, 0.8]]), -1.5, 0.9)
    rng = np.random.default_rng(4)
    sizes = [0, 1, 7, 40, 3]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    evidence = np.where(rng.random(bounds[-1]) < 0.3, rng.uniform(1, 5, bounds[-1]), 0)
    at, p = tagger.marginals(evidence, bounds)
    expected = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        edge, node = np.exp(tagger.edges), [np.array([1, np.exp(-1.5 + 0.9 * e)]) for e in evidence[a:b]]
        forward, back = [np.array([1.0, 0.0])], [np.ones(2)]
        for x in node:
            forward.append(forward[-1] @ edge * x)
        for x in node[::-1]:
            back.append(edge @ (x * back[-1]))
        both = [f * g for f, g in zip(forward[1:], back[-2::-1], strict=True)]
        expected += [m[1] / m.sum() for m, e in zip(both, evidence[a:b], strict=True) if e]
    assert at.tolist() == np.flatnonzero(evidence).tolist()
    assert np.allclose(p, expected)


def test_toxic_words_are_learned_and_located(spark, make_docs):
    # Made up for the test: the insult is "blorgface".
    texts = [prose(60, i) + " é " + (f"{prose(1, i)} blorgface {prose(5, i + 500)} blorgface" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = make_docs(texts)
    tagger = learn_tagger(docs.where("doc_id < 300"), labels)
    unseen = make_docs([*texts[300:], None, "", "Blorgface, blorgface!"])
    rows = {r.doc_id: r for r in tag_toxicity(unseen, tagger).collect()}
    assert all((rows[i].score >= 0.5) == (i % 4 == 0) for i in range(100))
    assert all(texts[300 + i][s.start: s.end] == "blorgface" for i in range(0, 100, 4) for s in rows[i].spans)
    assert [(s.start, s.end) for s in rows[102].spans] == [(0, 9), (11, 20)]
    assert rows[100].spans == [] and rows[100].score == rows[101].score < 0.5


def test_without_labels_nothing_is_toxic(make_docs, spark):
    docs = make_docs(["a b", None])
    tagger = learn_tagger(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 and r.spans == [] for r in tag_toxicity(docs, tagger).collect())


def test_known_secret_patterns():
    # All credentials here are made up for the test.
    text = 'é Password : "abcd1234" token=short api-key=abcdefgh APIKEY=\'a/b+c.d_\' AKIA0123456789AB AKIA12 ' + "0a" * 16 + " " + "f" * 31
    found = [(k, text[a:b]) for a, k, b in known_secrets(text)]
    assert found == [(0, 'Password : "abcd1234'), (0, "APIKEY='a/b+c.d_"), (1, "AKIA0123456789AB"), (2, "0a" * 16)]
    assert known_secrets("secret=token: abcdefghij") == []  # the first match takes "token"
    assert known_secrets("to\u212aen=abcdefgh") == []  # the Kelvin sign is no k


def test_formats_find_unlabelled_secrets(make_docs):
    # Made-up credentials of one format: eight, a dash and twelve characters.
    rng = random.Random(5)

    def key():
        return "".join(rng.choices("ghjkmn2345", k=8)) + "-" + "".join(rng.choices("GHJKMN2345", k=12))

    texts = [f"{prose(30, i)} averyverylongordinaryword{prose(1, i)} token={key()} and 20{i:02d}-01-01" for i in range(200)]
    bare = [f"é see {key()}", "see averyverylongordinarywordindeed", None, "", "1234567890123456"]
    docs = make_docs([*bare, *texts])
    rows = {r.doc_id: r.secrets for r in find_secrets(docs, learn_formats(docs)).collect()}
    assert [(s.start, s.end, s.known) for s in rows[0]] == [(6, 27, False)]
    assert rows[1] == rows[2] == rows[3] == rows[4] == []
    assert all([s.known for s in rows[5 + i]] == [True] for i in range(200))
    assert all(r.secrets == [] for r in find_secrets(make_docs(bare), learn_formats(make_docs(bare))).collect())


def test_formats_find_short_unlabelled_secrets(make_docs):
    # Made-up credentials of one format, twelve characters long, among made-up addresses, dates and names.
    rng = random.Random(6)

    def key():
        return "".join(rng.choices("ghjkmn", k=4)) + "".join(rng.choices("2345", k=4)) + "".join(rng.choices("GHJKMN", k=4))

    def ordinary():
        name = prose(1, rng.randrange(10**6))
        return f"{name}.{name}@{name}mail.com www.{name}.org/{name} 20{rng.randint(10, 99)}-01-{rng.randint(10, 28)} {name}street {name.title()}ville 555-{rng.randint(1000, 9999)}"

    docs = make_docs([f"see {key()} here", *(ordinary() for _ in range(50)), *(f"{ordinary()} password={key()}" for _ in range(200))])
    rows = {r.doc_id: r.secrets for r in find_secrets(docs, learn_formats(docs)).collect()}
    assert [(s.start, s.end, s.known) for s in rows[0]] == [(4, 16, False)]
    assert all(rows[i] == [] for i in range(1, 51))
    assert all([s.known for s in rows[i]] == [True] for i in range(51, 251))


def test_merged_states_accept_repeats():
    automaton = infer_automaton([bytes([1, 2] * n) for n in range(1, 9) for _ in range(2 ** (9 - n))])  # half go on each time
    assert len(automaton.step) < 8  # the prefix tree has 17 states
    likely, unlikely = automaton.likelihood(np.array([1, 2, 1, 2, 2, 1, 2, 1]), np.array([0, 4, 8]))
    assert likely > unlikely + 5


def test_fingerprints_share_what_texts_share(make_docs):
    text = prose(300, 1)
    docs = make_docs([text, text[:900] + prose(100, 2), prose(300, 3), None, "", "ab", "ab"])
    rows = {r.doc_id: r for r in with_next_document(docs).select("*", likeness("kept", "next_kept").alias("near")).collect()}
    assert rows[0].near > 0.5 and rows[1].near < 0.1 and rows[3].near == rows[5].near == 1
    assert [rows[i].next_text for i in range(7)] == [text[:900] + prose(100, 2), prose(300, 3), "", "", "ab", "ab", text]


def test_a_shared_run_is_always_found(make_docs):
    shared = prose(40, 5)
    docs = make_docs([f"{prose(i * 7, i)} {shared} {prose(60 - i, i + 90)}" for i in range(12)])
    kept = [{v >> 24 for v in r.kept} for r in with_fingerprint(docs, "text", "kept").collect()]
    assert set.intersection(*kept)


@pytest.mark.parametrize("letters", ["abcdefghijklmnop0123456789", "".join(map(chr, range(0x4E00, 0x4F00)))])
def test_a_moved_passage_is_found_without_white_space(make_docs, letters):
    # Made-up texts of random characters.
    rng = random.Random(8)
    shared, long = ("".join(rng.choices(letters, k=n)) for n in (40, 4000))
    docs = make_docs(["".join(rng.choices(letters, k=i)) + shared + "".join(rng.choices(letters, k=50)) for i in range(9)])
    kept = [{v >> 24 for v in r.kept} for r in with_fingerprint(docs, "text", "kept").collect()]
    assert set.intersection(*kept)
    pair = with_next_document(make_docs([long, "x" + long, "".join(rng.choices(letters, k=4000))]))
    near = {r.doc_id: r.near for r in pair.select("doc_id", likeness("kept", "next_kept").alias("near")).collect()}
    assert near[0] > 0.95 and near[1] < 0.05


def test_smallest_hash_of_each_window_rightmost_of_equals(make_docs):
    row = with_fingerprint(make_docs(["ab " * 40]), "text", "kept").first()
    places = [(1 << 24) - 1 - (v & ((1 << 24) - 1)) for v in row.kept]
    assert places == list(range(15, 37))  # all runs are equal, so each window keeps its last


def test_letters_table_splits_at_punctuation():
    words = split_words(pa.array(["Don't, stop-it!"]), LETTERS)
    assert [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends, strict=True)] == [b"don", b"t", b"stop", b"it"]


@pytest.mark.parametrize("labelled", [[], [("vile words here", 1)], [("vile words here", 1), ("fine words there", 0)], [("", 1), (None, 0)]])
def test_few_labelled_documents_still_give_scores(spark, make_docs, labelled):
    docs = make_docs([t for t, _ in labelled] + ["something else", None])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(labelled)], "doc_id long, toxic int")
    rows = tag_toxicity(docs, learn_tagger(docs, labels)).collect()
    assert len(rows) == len(labelled) + 2 and all(0 <= r.score <= 1 for r in rows)
