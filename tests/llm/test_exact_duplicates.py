import hashlib
import re

import numpy as np
import pytest

from tallyback.llm.exact_duplicates import TextIndex, directory_of, exact_duplicates, with_room
from tallyback.sources.store import Store

SCHEMA = "doc_id long, text string, keep_id string, part int"


def expected(rows):
    """Groups by comparing the replaced texts themselves."""
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    groups = {}
    for (doc_id, _), text in zip(rows, texts, strict=True):
        groups.setdefault(text, []).append(doc_id)
    out = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep = min((d for d in groups[text] if d is not None), default=None)
        out.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, index=None):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, exact_duplicates(documents, index).collect()), key=str)


ROWS = [
    *[(k, f"text {k % 40}" + " \t" * (k % 3)) for k in range(200)],
    *[(1000 + k, "common\ntext") for k in range(300)],
    *[(2000 + k, None if k % 2 else "") for k in range(4)],
    *[(3000, " "), (3001, "\v\f\r "), (3002, "a b"), (3003, "a b"), (3004, "A b"), (None, "a b"), (None, "lost"), (None, "lost"), (7, "text 7")],
    *[(4000, "long " * 300_000), (4001, "long  " * 300_000), (4002, "long " * 300_000 + ".")],
]


def test_groups_match_a_comparison_of_the_texts(spark):
    assert found(spark, ROWS) == expected(ROWS)
    assert found(spark, []) == []


@pytest.mark.parametrize("bits", [2, 64])
def test_small_buckets_and_chance_collisions_change_nothing(spark, tmp_path, bits):
    rows = ROWS[:-3]
    index = TextIndex(Store(spark, str(tmp_path)), "texts", capacity=100, bits=bits)
    assert found(spark, rows, index) == expected(rows)
    keys = {r.key for r in index.entries().collect()}
    assert len(keys) <= 4 if bits == 2 else len(index.table.folders()) > 4


def test_added_documents_meet_earlier_ones_and_leave_other_buckets(spark, tmp_path):
    index = TextIndex(Store(spark, str(tmp_path)), "texts", capacity=200)
    found(spark, ROWS[:200], index)
    before = index.table.folders()
    assert found(spark, [(900, "text 3"), (-1, "text 5")], index) == [r for r in expected([*ROWS[:200], (900, "text 3"), (-1, "text 5")]) if r[0] in (900, -1)]
    after = index.table.folders()
    assert len(before) >= 4 and 0 < len(set(after.values()) - set(before.values())) <= 2
    texts = [r.text for r in index.entries().collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"\s+", " ", t) for _, t in ROWS[:200]})


def test_full_buckets_split_and_the_directory_doubles():
    start = directory_of([])
    assert start.tolist() == [2, 3]
    sizes = np.array([9, 0, 0, 0, 4, 0, 3, 3])
    split = with_room(start, sizes, 8)
    assert split.tolist() == [8, 9, 5, 5, 6, 6, 7, 7]  # the first 9 can't be split any further
    assert with_room(start, sizes, 100).tolist() == [2, 3]
    assert directory_of({8, 5, 3}).tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
