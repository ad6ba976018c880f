import corpus_pipeline
from tallyback.llm.decontamination import without_tests
from tallyback.llm.near_duplicates import one_of_each_group

SCHEMA = "doc_id long, text string, lang string, text_key long, kept string"
LONG = " ".join(f"w{k}" for k in range(60))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in rows], SCHEMA)


def ids(documents):
    assert documents.columns == ["doc_id", "text", "lang", "text_key", "kept"]
    return sorted((r.doc_id or 0, (r.text or "")[:5]) for r in documents.collect())


def test_one_document_of_each_group_stays(spark):
    rows = [(4, LONG), (2, LONG + " more"), (2, LONG + " more"), (3, "other text"), (4, "a second text of four"), (None, LONG), (7, None), (8, "")]
    assert ids(one_of_each_group(frame(spark, rows))) == [(0, "w0 w1"), (2, "w0 w1"), (3, "other"), (4, "a sec"), (7, ""), (8, "")]
    assert ids(one_of_each_group(frame(spark, []))) == []


def test_the_pipeline_drops_copies_from_four_fifths_alike(spark):
    words = [f"w{k}" for k in range(204)]  # 200 shingles; 180 of 220 and 176 of 224 are shared
    rows = [(1, " ".join(words)), (2, " ".join(words[20:] + [f"x{k}" for k in range(20)])), (3, " ".join(words[:180] + [f"y{k}" for k in range(24)]))]
    assert [i for i, _ in ids(corpus_pipeline.near_duplicates(spark, frame(spark, rows), ""))] == [1, 3]


def test_documents_with_tests_go_whatever_their_id(spark):
    rows = [(1, LONG), (None, f"so {LONG}"), (None, "clean text"), (2, "clean text"), (3, None)]
    benchmark = spark.createDataFrame([(1, LONG, 5)], "item_id long, text string, text_key long")
    assert ids(without_tests(frame(spark, rows), benchmark)) == [(0, "clean"), (2, "clean"), (3, "")]
