"""The corpus pipeline stage by stage, and as a whole."""

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.mixing import mix_sources


def test_stages_keep_clean_documents_and_apply_their_decisions(spark):
    text = " ".join(f"word{i} of the text" for i in range(60))
    # The address is made up for the test.
    rows = [(1, text, "en", "a", 9), (2, text + " end", "en", "b", 9), (3, "mail x@y.example.com please", None, None, None), (4, "12 !", "en", "a", 4), (5, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 3], [1, 3], [1, 3], [1, 3]]
    assert docs.where("doc_id = 3").first().text == "mail <email> please"


def test_language_is_predicted_once_for_each_text(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "a", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    plan = corpus_pipeline.keep_known_languages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_packing_follows_the_mix_whatever_order_rows_arrive_in(spark):
    docs = spark.range(800).selectExpr("id as doc_id", "'a b c' as text", "'en' as lang", "if(id % 4 = 0, 'a', 'b') as source", "5L as n_chars")
    place = {r.doc_id: r.mix_order for r in mix_sources(docs).collect()}
    tasks = {}
    for r in corpus_pipeline.pack_sequences(spark, docs.orderBy(F.desc("doc_id")), "").select("doc_id", "sequence_id").collect():
        tasks.setdefault(r.sequence_id >> 36, []).append(place[r.doc_id])
    spans = [(min(p), max(p)) for _, p in sorted(tasks.items())]
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_pipeline_packs_the_documents_table(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert packed.select("doc_id").distinct().count() > 150
