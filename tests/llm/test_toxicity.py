import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyback.llm.labelled import held_out
from tallyback.llm.toxicity import disguises, fit_toxicity, lattice, letter_costs, letter_model, needed, restored, rising, score_texts, shorter, spellings, vocabulary

DOCUMENTS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int, text string"
# Insults stand for toxic words; all texts are made up for the test.
PLAIN = "the people of this town walk along the river and talk about weather music gardens stories letters".split()
INSULTS = ["idiot", "stupid"]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for k in range(1500):
        words = draw.choices(PLAIN, k=30)
        toxic = k % 5 == 0
        if toxic:
            words[draw.randrange(30)] = INSULTS[k // 5 % 2]
        rows.append((k, " ".join(words), None))
        labels.append((k, int(toxic), None))
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


@pytest.fixture(scope="module")
def cost(model):
    return letter_costs(model.letters.common | {r.sequence: r.n for r in model.letters.sequences.collect()})


def test_letter_costs_are_chances_over_all_documents(cost):
    assert sum(math.exp(-cost(" th", letter)) for letter in "abcdefghijklmnopqrstuvwxyz ") == pytest.approx(1, abs=0.01)
    assert cost(" th", "e") < 1 < cost(" th", "q")


def test_letter_sequences_match_a_plain_count(spark):
    texts = ["Über éé, naïve!", "über x2 (über)", None, ""]
    expected = Counter()
    for word in ["über", "éé", "naïve", "über", "über"]:
        padded = f" {word} "
        expected.update(padded[a:b] for a in range(len(padded)) for b in range(a + 1, len(padded) + 1) if b - a <= 5 and b > 1)
    letters = letter_model(vocabulary(spark.createDataFrame([(1, t, None) for t in texts], DOCUMENTS)))
    assert {r.sequence: r.n for r in letters.sequences.collect()} == expected
    assert letters.common[""] == sum(n for s, n in expected.items() if len(s) == 1)


def priced(steps, cost):
    """The text and cost of one choice of readings, letter by letter."""
    total, text = 0.0, " "
    for letter, price in steps:
        total += price
        if letter and not letter == text[-1] == " ":
            total += cost(text[text.rindex(" ") :][-4:], letter)
            text += letter
    return total + (cost(text[text.rindex(" ") :][-4:], " ") if text[-1] != " " else 0), text[1:]


@pytest.mark.parametrize("seen", ["1d10t", "st.up!d", "a+1l", "ll00ks", "9!rl", "t@1k", "1.1.1"])
@pytest.mark.parametrize("spelled", [False, True])
def test_readings_match_a_search_over_all_of_them(cost, seen, spelled):
    every = [priced(steps, cost) for steps in itertools.product(*lattice(seen, spelled))]
    assert min(total for total, text in every if text == restored(seen, cost, spelled)) == pytest.approx(min(every)[0])


def test_asked_sequences_are_all_that_a_reading_looks_up(model):
    class Asked(dict):
        def get(self, key, default=None):
            self[key] = 0
            return default

    for word in ["1d10t", "i d i o t", "$tup!d", "don't", "a+b", "letter"]:
        for seen, spelled in disguises(word):
            looked_up = Asked()
            restored(seen, letter_costs(looked_up), spelled)
            assert looked_up.keys() - {""} <= shorter(needed(seen, spelled))


@pytest.mark.parametrize("seen", ["1d10t", "i d i o t", "i.d.i.o.t", "idiooot", "id!ot", "i-d-1-0-t"])
def test_disguised_words_are_restored(cost, seen):
    assert restored(seen, cost) == "idiot"


def test_shares_rise_with_the_value():
    values, shares = rising(np.array([0.1, 0.4, 0.2, 0.3, 0.9, 0.8]), np.array([0, 0, 0, 1, 1, 1]), 0.5)
    assert np.allclose(values, [0.15, 0.35, 0.85])
    assert np.allclose(shares, [0.5 / 3, 0.5, 2.5 / 3])


def test_held_out_and_disguised_texts(spark, corpus, model):
    scores = {r.doc_id: r.score for r in score_texts(corpus[0].where(held_out()), model).collect()}
    assert len(scores) > 200
    assert all((s >= 0.5) == (k % 5 == 0) for k, s in scores.items())
    texts = ["you 1d10t there", "what an i d i o t he is", "STUUUPID!!", "the people walk", None, "", " \n", "the river " * 40_000, "so st.up.id"]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCUMENTS), model).collect()}
    assert [k for k, s in sorted(found.items()) if s >= 0.5] == [0, 1, 2, 8]
    assert found[4] == found[5] == found[6] == model.chances.base


def test_signs_for_outer_letters_and_doubled_letters(spark, corpus, model):
    # Disguised insults and harmless texts, made up for the test.
    toxic = ["you $tupid man", "what an !diot", "(|diot!!)", "so stuupid", "an idioot.", "$ t u p i d", '"$tup!d!"', "!d!ot"]
    harmless = ["the people walk!", "(letters) and stories!!", "$100 | !", "about the weather..."]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(k, t, None) for k, t in enumerate(toxic + harmless)], DOCUMENTS), model).collect()}
    assert [k for k, s in sorted(found.items()) if s >= 0.5] == list(range(len(toxic)))


def test_a_sign_at_the_end_is_read_as_a_letter_or_not_at_all(cost):
    assert {restored(s, cost, spelled=True) for s in spellings("worthle$$!")} >= {"worthle", "worthless"}


def test_without_rows_or_labels_all_scores_are_a_half(spark, corpus):
    documents, labels = corpus
    model = fit_toxicity(documents.limit(0), labels.limit(0))
    assert {r.score for r in score_texts(documents.limit(3), model).collect()} == {0.5}
    assert score_texts(documents.limit(0), model).collect() == []


def test_many_harmless_words_do_not_add_up(spark, model):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(100_000)) for _ in range(5)]
    scores = score_texts(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCUMENTS), model).collect()
    assert max(r.score for r in scores) < 0.5
