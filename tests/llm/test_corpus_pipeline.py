"""Rows that arrive twice and ids that are used again.  All texts are made up for the tests."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_text_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    near, other, third = long + " end", "a text of its own that nothing else is like", "one more text that stands alone here"
    rows = [(1, long, "a")] * 3 + [(2, near, "a"), (2, other, "b"), (None, third, "b"), (None, third, "b"), (None, other, "a"), (5, third, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    assert distinct.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in distinct.collect()) == {(1, long): 1, (2, near): 1, (2, other): 1, (5, third): 1}
    separate = corpus_pipeline.separate_documents(spark, distinct, "")
    assert Counter((r["doc_id"], r["text"]) for r in separate.collect()) == {(1, long): 1, (2, other): 1, (5, third): 1}


def test_texts_with_one_id_are_mixed_apart(spark):
    rows = [(7, "one two three four", "a"), (7, "five six", "b"), (8, "seven eight nine", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").collect()
    words = Counter()
    for r in mixed:
        words[r["source"]] += len(r["text"].split())
    assert sum(words.values()) in (13, 14) and words["a"] <= 8 and words["b"] <= 4 and words["c"] <= 6


def test_columns_of_any_name_survive(spark):
    """Made-up documents with a column that has the name the stages would use."""
    rows = [(7, "one text", 70), (7, "another text", 71), (None, "one text", 72), (9, "one text", 73)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _own_id int")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.separate_documents):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert len(set(map(tuple, kept.collect())) & set(rows)) == 2


def test_all_stages_from_tables_to_sequences(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    pieces = corpus_pipeline.run(spark, source)
    assert pieces.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()
    fill = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n > 2048 or n <> end").isEmpty() and not fill.isEmpty()

    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    nothing = corpus_pipeline.run(spark, str(tmp_path))
    assert nothing.columns == pieces.columns and nothing.isEmpty()
