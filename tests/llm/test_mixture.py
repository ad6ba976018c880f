import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyback.llm.mixture import FLATTENING, branch_weights, granted, mixed

SCHEMA = "doc_id long, text string, lang string, source string, mixture int, tokens long"


def totals(rows, *levels):
    out = Counter()
    for r in rows:
        out[tuple(r.mixture[x] for x in levels)] += r.mixture.tokens
    return out


def draw(spark, rows, **options):
    return mixed(spark.createDataFrame(rows, SCHEMA), F.col("text"), F.col("tokens"), **options).collect()


def test_shortages_go_to_siblings_before_other_families(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 50, ("web", "fr", "c"): 2000, ("books", "en", "d"): 3000}
    rows = [(k, d, lang, s, 0, 1) for (d, lang, s), n in sizes.items() for k in range(n)]
    weights = {("web",): 0.5, ("books",): 0.5, ("web", "en"): 0.5, ("web", "fr"): 0.5, ("web", "en", "a"): 0.5, ("web", "en", "b"): 0.5}
    found = totals(draw(spark, rows, weights=weights, budget=1200, epochs=1), "domain", "lang", "source")
    assert found == {("web", "en", "a"): 250, ("web", "en", "b"): 50, ("web", "fr", "c"): 300, ("books", "en", "d"): 600}
    found = totals(draw(spark, rows, weights=weights, budget=2000, epochs=1), "domain", "lang", "source")
    assert found == {("web", "en", "a"): 400, ("web", "en", "b"): 50, ("web", "fr", "c"): 550, ("books", "en", "d"): 1000}


def test_epochs_repeat_everything_before_the_last_one(spark):
    rows = [(k, "web", "en", "a", 0, k % 7) for k in range(9000)]
    available = sum(r[-1] for r in rows)
    found = draw(spark, rows, weights={}, budget=2.25 * available, epochs=3)
    by_epoch = defaultdict(list)
    for r in found:
        by_epoch[r.mixture.epoch].append(r.doc_id)
    assert sorted(by_epoch[0]) == sorted(by_epoch[1]) == list(range(9000))
    assert 0 <= sum(k % 7 for k in by_epoch[2]) - 0.25 * available < 7
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "source", "mixture", "tokens"}
    other = draw(spark, rows, weights={}, budget=0.25 * available, epochs=3, seed=5)
    assert {r.doc_id for r in other} != set(by_epoch[2])


def test_missing_values_empty_texts_and_empty_tables(spark):
    rows = [(None, None, None, None, 0, None), (1, None, None, None, 0, 10), (1, None, None, None, 0, 10), (2, "web", "en", "a", 0, 0)]
    found = draw(spark, rows, weights={}, epochs=1)
    assert totals(found, "domain", "lang") == {("", ""): 20}
    assert draw(spark, [], weights={}) == []


def test_excluded_branches_leave_their_part_to_others(spark):
    sizes = {("web", "en", "a"): 600, ("web", "en", "b"): 200, ("books", "en", "c"): 1000}
    rows = [(k, d, lang, s, 0, 1) for (d, lang, s), n in sizes.items() for k in range(n)]
    found = draw(spark, rows, weights={("web",): 0.5, ("books",): 0.5, ("web", "en", "a"): 0}, budget=1200, epochs=1)
    assert totals(found, "domain", "source") == {("web", "b"): 200, ("books", "c"): 1000}
    found = draw(spark, rows, weights={("web",): 0.9}, budget=500, epochs=1)
    by_domain = totals(found, "domain")
    assert 450 <= by_domain[("web",)] <= 451 and by_domain[("books",)] == 50  # each leaf ends with the document that reaches its budget


def plain_grants(tree, weights, budget, epochs, path=()):
    """The same budgets, by going down the tree family by family."""

    def tokens(node, at):
        """What a branch has, without what is left out."""
        if not isinstance(node, dict):
            return node
        return sum(tokens(c, (*at, n)) for n, c in node.items() if weight_of(node, at, n) > 0)

    def weight_of(node, at, name):
        if (*at, name) in weights:
            return weights[(*at, name)]
        left = max(0, round(1 - sum(w for p, w in weights.items() if p[:-1] == at), 9))
        return left and 1.0

    if not isinstance(tree, dict):
        return {path: budget}
    sizes = {n: tokens(c, (*path, n)) for n, c in tree.items() if weight_of(tree, path, n) > 0}
    sizes = {n: s for n, s in sizes.items() if s}
    free = sum(s**FLATTENING for n, s in sizes.items() if (*path, n) not in weights)
    left = max(0, round(1 - sum(w for p, w in weights.items() if p[:-1] == path), 9))
    shares = {n: weights.get((*path, n), left * s**FLATTENING / free if free else 0) for n, s in sizes.items()}
    out, open_ones, rest = {}, set(sizes), budget
    while open_ones:
        whole = sum(shares[n] for n in open_ones)
        full = [n for n in open_ones if rest * shares[n] / whole >= sizes[n] * epochs]
        grants = {n: sizes[n] * epochs for n in full} or {n: rest * shares[n] / whole for n in open_ones}
        for n, grant in grants.items():
            out |= plain_grants(tree[n], weights, grant, epochs, (*path, n))
        open_ones -= set(grants)
        rest -= sum(grants.values())
    return out


@pytest.mark.parametrize("seed", range(6))
def test_budgets_match_a_plain_recursion(spark, seed):
    pick = random.Random(seed)
    tree = {d: {g: {s: pick.randint(1, 999) for s in "abc"[: pick.randint(1, 3)]} for g in ("en", "fr")[: pick.randint(1, 2)]} for d in ("x", "y", "z")}
    paths = [(d,) for d in tree] + [(d, g) for d in tree for g in tree[d]] + [(d, g, s) for d in tree for g in tree[d] for s in tree[d][g]]
    weights = {p: pick.choice([0, 0.2, 0.3, 0.5]) for p in paths if pick.random() < 0.4}
    rows = [("\0".join((d, g, s)), d, g, s, n) for d in tree for g in tree[d] for s, n in tree[d][g].items()]
    leaves = branch_weights(spark.createDataFrame(rows, "path string, domain string, lang string, source string, tokens long"), weights)
    budget = pick.choice([100, 2000, 50_000])
    found = {tuple(r.path.split("\0")): r.grant for r in granted(leaves, budget, 2).collect()}
    assert found == pytest.approx(plain_grants(tree, weights, budget, 2))
