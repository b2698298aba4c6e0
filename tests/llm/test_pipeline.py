"""The staged pipeline on small built tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tally.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None, "s", 6) for i in range(5)], SCHEMA)
    assert corpus_pipeline.known_language(spark, docs, "").count() == 5


def test_tokens_that_decode_to_another_text_fail(spark):
    docs = spark.createDataFrame([(1, "a", "x", "s", 1), (1, "a", "x", "s", 1), (2, None, "x", "s", 1),
                                  (None, "b", "x", "s", 1)], SCHEMA)
    decoded = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    assert corpus_pipeline.checked(decoded, docs).count() == 4
    wrong = decoded.withColumn("text", F.lit("c").cast("binary"))
    with pytest.raises(PySparkException, match="do not decode"):
        corpus_pipeline.checked(wrong, docs).collect()


def test_whole_pipeline(spark):
    folder = fresh_dir(spark, "tables")
    texts = ["The first of the documents is about rivers and the towns beside them. " * 3,
             "Another one tells of a mountain road in the winter. " * 4, None, ""]
    docs = [(i, t, None, f"s{i}", 1) for i, t in enumerate([*texts, texts[0]])]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "a mountain road in the winter. Another one tells"), (2, "the")],
                          "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # The copy and the one with a passage of the test set go; empty texts are one group.
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 2}
