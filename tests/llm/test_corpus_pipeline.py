"""The whole pipeline over tables with nulls, repeated rows and repeated keys."""

import corpus_pipeline
from ebbflow.llm import jaccard_join


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    columns, kept = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd).persist()
        assert kept.columns == columns
        counts.append(kept.count())
    toxic, alone, clean, renamed = counts[1:]
    assert counts[0] > toxic > alone > clean == renamed
    groups = jaccard_join.similar_groups(kept, words_each=5, percent=80)
    assert groups.where("doc_id <> component_id").count() == 0
    packs = corpus_pipeline.pack(spark, kept, odd)
    words = kept.selectExpr(r"size(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)) as n").where("n > 0").agg({"n": "sum"}).first()[0]
    assert packs.agg({"n_words": "sum"}).first()[0] == words


def test_run_returns_the_packed_documents(spark, sf001):
    packs = corpus_pipeline.run(spark, sf001)
    assert packs.count() > 0
    assert packs.groupBy("pack_group", "pack_id").sum("n_words").where("`sum(n_words)` > 4096").count() == 0
