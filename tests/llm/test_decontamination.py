import random

import numpy as np
import pyarrow as pa
import pytest

from tallyback.llm import decontamination
from tallyback.llm.decontamination import contained_tests, telling_seeds, tiles

DOCUMENTS = "doc_id long, text string, item_id long"
BENCHMARK = "item_id long, text string, doc_id long"
TEST = "Where does the river cross the old stone bridge? It crosses near the mill, north of town."
OTHER = " ".join(f"filler{k}" for k in range(300))


def overlap_by_search(document, test, shortest):
    """The tiles found by comparing every pair of positions again for each tile."""
    document, test, found = list(document), list(test), []
    while True:
        best = (shortest - 1, 0, 0)
        for b in range(len(test)):
            for a in range(len(document)):
                n = 0
                while a + n < len(document) and b + n < len(test) and document[a + n] == test[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < shortest:
            return found
        found.append((a, b, n))
        document[a : a + n], test[b : b + n] = [-1] * n, [-2] * n


def test_tiles_match_a_plain_search():
    draw = np.random.default_rng(3)
    for _ in range(60):
        document, test = draw.integers(1, 4, 40).astype(np.uint64), draw.integers(1, 4, 25).astype(np.uint64)
        found = tiles(document, test, 3)
        assert [t[2] for t in found] == [t[2] for t in overlap_by_search(document, test, 3)]
        assert all((document[a : a + n] == test[b : b + n]).all() for a, b, n in found)


def test_reordered_and_edited_passages_are_found(spark):
    swapped = "it crosses near the mill north of town " + OTHER + " WHERE does the river cross the old stone bridge"
    half = "where does the river cross the other one"
    documents = [
        (1, f"{OTHER} {TEST} {OTHER}", 0),
        (2, swapped, 0),
        (3, half, 0),
        (4, OTHER, 0),
        (5, None, 0),
        (6, "", None),
        (None, TEST, 0),
        (1, f"{OTHER} {TEST} {OTHER}", 0),
        (8, f"{TEST} " * 3000, 0),
    ]
    benchmark = [(10, TEST, 1), (10, TEST, 2), (11, None, 1), (12, "too short", 1), (13, "", 1), (None, "one more test of seven words here", 1)]
    found = contained_tests(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK)).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.coverage, r.n_tiles) for r in found) == [(0, 10, 1.0, 1), (1, 10, 1.0, 1), (1, 10, 1.0, 1), (2, 10, 1.0, 2), (8, 10, 1.0, 1)]


def test_short_tests_and_scripts_without_spaces_are_found(spark):
    documents = [(1, f"{OTHER} Name the capital! {OTHER}", 0), (2, "capital, name the", 0), (3, "他说天空为什么是蓝色的呢", 0), (4, "name the", 0), (5, f"{TEST} Photosynthesis.", 0)]
    benchmark = [(10, "name the capital", 0), (11, "天空为什么是蓝色的？", 0), (12, "Photosynthesis", 0), (13, TEST, 0), (14, "?", 0)]
    found = contained_tests(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK)).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.longest_tile) for r in found) == [(1, 10, 1.0, 3), (3, 11, 1.0, 9), (5, 12, 1.0, 1), (5, 13, 1.0, 17)]


def test_pairs_match_a_comparison_of_all_texts(spark):
    # Texts made up of few words, so that most share runs; many start with the same phrase.
    draw, phrase = random.Random(7), "answer the question below with one word only"
    benchmark = [(k, (f"{phrase} " if k % 2 else "") + " ".join(draw.choices("abcde", k=draw.randrange(1, 24))), 0) for k in range(40)]
    documents = []
    for k in range(80):
        parts = [draw.choice(benchmark)[1].split() for _ in range(2)]
        pieces = [p[draw.randrange(len(p)) :] for p in parts] + [phrase.split(), draw.choices("abcdefgh", k=20)]
        draw.shuffle(pieces)
        documents.append((k, " ".join(w for p in pieces for w in p), 0))
    expected = set()
    for k, text, _ in documents:
        for item, test, _ in benchmark:
            ids = {w: i + 1 for i, w in enumerate(sorted({*text.split(), *test.split()}))}
            one, other = ([ids[w] for w in t.split()] for t in (text, test))
            found = overlap_by_search(one, other, min(5, len(other)))
            if sum(n for *_, n in found) >= 0.5 * len(other):
                expected.add((k, item))
    found = contained_tests(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 80 < len(expected) < 3000


def test_a_common_phrase_makes_no_pairs():
    phrase, rest = "answer the question below with one word only", "which river crosses the old town near the northern mill today"
    (phrase_only, whole) = (next(decontamination.test_seeds([pa.RecordBatch.from_pylist([{"item_id": 1, "text": t}])], 5)) for t in (phrase, f"{phrase} {rest}"))
    common = set(phrase_only["seeds"][0].as_py())
    spread = [(seed, 1000 if seed in common else 1) for seed in whole["seeds"][0].as_py()]
    columns = [pa.array([7]), whole["words"], whole["size"], pa.array([spread], pa.map_(pa.int64(), pa.int64()))]
    kept = next(telling_seeds([pa.RecordBatch.from_arrays(columns, ["test_key", "words", "size", "found"])], 0.5))["seed"].to_pylist()
    assert kept
    assert not common & set(kept)


@pytest.mark.parametrize(("documents", "benchmark"), [([], [(1, TEST, 1)]), ([(1, TEST, 1)], []), ([], [])])
def test_empty_tables_match_nothing(spark, documents, benchmark):
    found = contained_tests(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK))
    assert found.collect() == []
