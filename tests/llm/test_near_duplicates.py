import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyback.llm.near_duplicates import REGISTERS, band_size, by_band, estimated, near_duplicates, registers_of, shingle_sets
from tallyback.operators.components import components

SCHEMA = "doc_id long, text string, component_id string"


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    """Smallest id reachable over links between all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    lowest = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while True:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for _ in range(25):  # each base text has copies with more and more words changed
        base = draw.choices(words, k=draw.choice([4, 5, 12, 60, 400]))
        for copy in range(12):
            text = list(base)
            for _ in range(copy // 2):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows) * 7 % 3001, " ".join(text)))
    rows += [(5001, None), (5002, ""), (5003, " \t\n"), (5004, "One"), (5005, "one"), (5006, "a b c d e " * 20_000)]
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(4)).collect()
    expected = expected_groups(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id for r in found if r.kept} == set(expected.values())
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(t)) for i, t in rows}


def test_a_chain_of_copies_is_one_group(spark):
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(f"x{i}" if i < 10 * k else w for i, w in enumerate(words)), None) for k in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.component_id for r in found.collect()} == {0}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d e f", None), (None, "a b c d e f", None), (3, "a b c d e f", None), (3, "a b c d e f", None)]
    found = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(3, 3, True)] * 2 + [(None, None, True)] * 2
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [20, 200, 3000])
def test_equal_registers_estimate_similarity(size):
    draw, estimates = random.Random(size), []
    for trial in range(20):
        words = [f"{trial}-{draw.random()}" for _ in range(size)]
        texts = pa.array([" ".join(words[: size * 9 // 10]), " ".join(words)])
        one, two = registers_of(*shingle_sets(texts))
        assert len(one) == REGISTERS
        estimates.append(estimated((one == two).mean()))
    assert abs(np.mean(estimates) - (size * 9 // 10 - 4) / (size - 4)) < 0.04


@pytest.mark.parametrize("similarity", [70, 80, 85])
def test_pairs_just_similar_enough_share_a_band(similarity):
    draw, missed = np.random.default_rng(similarity), 0
    for _ in range(40):
        same = draw.random((500, REGISTERS)) < similarity / 100
        missed += (~by_band(same, band_size(similarity)).all(axis=2).any(axis=1)).sum()
    assert missed <= 8  # of 20,000 pairs


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 200)] + [(5, k) for k in range(300, 340)] + [(7, 7), (340, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 100 for k in range(100, 201)} | {k: 5 for k in [5, *range(300, 341)]}
