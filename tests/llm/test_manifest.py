import hashlib

import pytest

from tallyback.llm import manifest
from tallyback.llm.manifest import FIELDS, folded, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root of a list of digests and each one's siblings, level by level."""
    places, level, siblings = list(range(len(leaves))), list(leaves), [[] for _ in leaves]
    while len(level) > 1:
        for k, at in enumerate(places):
            siblings[k] += [d for j, d in enumerate(level[at // 2 * 2 : at // 2 * 2 + 2]) if j != at % 2]
        level, places = [digest(*level[k : k + 2]) for k in range(0, len(level), 2)], [p // 2 for p in places]
    return level[0], siblings


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(field, r)))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([digest(*map(field, r)) for r in groups[g]]) for g in langs}
    root, upper = tree([trees[g][0] for g in langs])
    out = []
    for g, above in zip(langs, upper, strict=True):
        for row, below in zip(groups[g], trees[g][1], strict=True):
            out.append((row[0], digest(*map(field, row)), trees[g][0], root, "".join(below + above)))
    return sorted(out, key=str)


def found(spark, rows):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    proofs = merkle_manifest(documents, list(FIELDS), "lang", "doc_id").withColumn("again", folded(manifest.F.col("leaf"), manifest.F.col("siblings"))).collect()
    assert all(p.again == p.root for p in proofs)
    return sorted([(p.doc_id, p.leaf, p.subroot, p.root, "".join(s.before + s.after for s in p.siblings)) for p in proofs], key=str)


@pytest.mark.parametrize("digits", [2, 10])
def test_proofs_match_a_tree_built_level_by_level(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 2**digits)
    sizes = {"en": 37, "de": 1, None: 3, "": 2, "é": 5, "z": 16, "Z": 17}
    rows = [(k * 7 % 101 + 1000 * g, "web", lang, k, f"text {k}") for g, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    rows += [(None, None, "en", None, None), (None, None, "en", None, None), (5, "a", "en", 1, ""), (5, "a", "en", 1, "ü:1"), (6, "ab", "en", 1, "x" * 100_000)]
    assert found(spark, rows) == expected(rows)


def test_one_row_and_none(spark):
    rows = [(1, "web", "en", 3, "abc")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []
