import random

import pytest

import corpus_pipeline

PLAIN = "the people of this town walk along the river and talk about weather music gardens stories letters bridges markets".split()
SPAM = "click here buy now!!! $$$ free offer winner >>> subscribe".split()
TEST = "where does the old northern road cross the river before it reaches the mill"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents made up for the test, with a copy, a contained test and rows without text."""
    draw, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: " ".join(draw.choices(PLAIN if k % 2 == 0 else SPAM, k=80)) for k in range(600)}
    texts |= {1000: texts[0], 1002: f"{texts[2]} {TEST} {texts[4]}", 1004: None, 1006: ""}
    documents = [(k, t, "en", "web", None if t is None else len(t)) for k, t in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k % 2 == 0), 0) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, TEST), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_only_clean_single_documents_reach_the_token_files(spark, folder):
    found = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    ids = {r.doc_id for r in found}
    assert len(ids & set(range(0, 600, 2))) > 100
    assert not any(k % 2 for k in ids)
    assert 1002 not in ids
    assert not {0, 1000} <= ids
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
