"""Which documents the stages of the corpus pipeline keep, on made-up rows."""

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["plain words", "É", "日本", "12 — !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_unlabelled_documents_get_a_language(spark):
    texts = [("the house and the garden of the king", "en"), ("das Haus und der Garten von dem König", "de")] * 5
    texts += [("the garden and the house", None), ("der Garten und das Haus", None), ("", None)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: lang for i, (_, lang) in enumerate(texts[:10])} | {10: "en", 11: "de"}
