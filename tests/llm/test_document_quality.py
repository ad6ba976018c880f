import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyback.llm.labelled import held_out
from tallyback.llm.quality import MEASURES, fit_quality, fit_tables, measures, quality_of, tree

DOCUMENTS, LABELS = "doc_id long, text string, quality string", "doc_id long, quality int, text string"


def test_measures_of_a_small_text():
    found = dict(zip(MEASURES, measures(pa.array(["No no no|\nYES 12", None, " "]))[0], strict=True))
    expected = {"log_words": np.log(6), "word_length": 16 / 5, "capitals": 4 / 16, "digits": 2 / 16, "bars": 1 / 16, "line_ends": 1 / 5, "distinct_words": 1, "follows_itself": 0}
    assert {k: found[k] for k in expected} == expected
    assert not measures(pa.array(["a", None, " "]))[1:].any()
    assert measures(pa.array(["a a a b", "x"]))[0][MEASURES.index("commonest_word")] == 0.75
    assert measures(pa.array([], pa.string())).shape == (0, len(MEASURES))


def test_a_tree_finds_a_corner_of_a_grid():
    slope = np.ones((4, 4))
    slope[2:, 3:] = -3
    values, gain = tree(slope, np.ones((4, 4)))
    assert gain > 0
    assert (values[2:, 3:] > 0).all()
    assert (values[:2] < 0).all()


def test_pairs_of_measures_explain_what_single_ones_cannot():
    draw = np.random.default_rng(2)
    table = draw.normal(size=(4000, 4))
    good = (table[:, 1] * table[:, 2] > 0).astype(int)
    model = fit_tables(table[:3000], good[:3000])
    assert (1, 2) in model.pairs
    assert ((model.sums(model.bins(table[3000:])) > 0) == good[3000:]).mean() > 0.9


def test_held_out_documents_are_told_apart(spark):
    draw, rows, labels = random.Random(4), [], []
    words = [f"{a}{b}{c}" for a in ("ta", "ro", "mi", "lek") for b in ("n", "st", "r") for c in ("o", "en", "ing", "a")]
    for k in range(1200):
        text = [draw.choice(words) for _ in range(draw.randrange(20, 200))]
        junk = k % 4 == 0
        if junk:
            text = [[w.upper() + "!!" for w in text], text[:5] * 20, [w + " |" for w in text]][k // 4 % 3]
        rows.append((k, " ".join(text), None))
        labels.append((k, int(not junk), None))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    model = fit_quality(documents, spark.createDataFrame(labels, LABELS))
    found = documents.where(held_out()).select("doc_id", quality_of(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (None, "word " * 50_000, None)], DOCUMENTS)
    assert all(0 <= r.score <= 1 for r in odd.select(quality_of(model, F.col("text")).alias("score")).collect())


def test_without_labels_every_text_scores_a_half(spark):
    documents = spark.createDataFrame([(1, "some text", None)], DOCUMENTS)
    model = fit_quality(documents, spark.createDataFrame([], LABELS))
    assert documents.select(quality_of(model, F.col("text")).alias("score")).first().score == 0.5
