"""An index that follows the corpus as its files come, change and go.

Terms are counted per file, and a run counts only the files that are new or hold other lines
than before. A small ledger, ``files``, has one row for each file of the corpus and names the
run whose ``counts`` hold the file's terms; rows that no ledger entry points to are dead. The
ledger is written last, so a run that was stopped is simply run again. Stop words are taken
out when the index is read, so their list may change at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import text as tx
from tally.plans import corpus as cp
from tally.session import broadcast_if_small, fresh_dir, read_if_written, stored
from tally.sources import read_corpus, read_table
from tally.sources.tables import CORPUS_LINES

FILES = "file_path string, n_lines bigint, digest bigint, counted_in bigint"
COUNTS = "file_path string, doc_id string, term string, tf bigint, run bigint"
# Runs whose counts may be in use; beyond it the next run gathers them all.
MAX_RUNS = 20


def file_states(corpus_lines: DataFrame) -> DataFrame:
    """What each file holds now: its number of lines and a digest of them in their places."""
    return corpus_lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"))


def file_term_counts(corpus_lines: DataFrame) -> DataFrame:
    """Occurrences of each term in each file: ``file_path, doc_id, term, tf``."""
    return (tx.tokenize(read_corpus(corpus_lines), positions=False)
            .groupBy("file_path", "doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))


def last_run(spark: SparkSession, out_dir: str) -> int | None:
    """The latest finished run, or None before the first."""
    runs = read_if_written(spark, f"{out_dir}/runs", "run bigint")
    return None if runs is None else runs.agg(F.max("run")).first()[0]


def known_files(spark: SparkSession, out_dir: str, run: int | None) -> DataFrame:
    """The ledger as ``run`` left it."""
    if run is None:
        return spark.createDataFrame([], FILES)
    return spark.read.schema(FILES).parquet(f"{out_dir}/files/run={run}")


def counts_of(files: DataFrame, out_dir: str) -> DataFrame:
    """The stored term counts of ``files``, each from the run that counted it."""
    spark = files.sparkSession
    # At most MAX_RUNS + 1 rows.
    runs = [r.counted_in for r in files.select("counted_in").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], COUNTS).drop("run")
    counts = spark.read.schema(COUNTS).option("basePath", f"{out_dir}/counts").parquet(
        *(f"{out_dir}/counts/run={run}" for run in runs))
    live = files.select("file_path", F.col("counted_in").alias("run"))
    return counts.join(live, ["file_path", "run"], "left_semi").drop("run")


def update_index(corpus_lines: DataFrame, out_dir: str) -> None:
    """Bring the index under ``out_dir`` up to date with all lines of the corpus."""
    spark = corpus_lines.sparkSession
    last = last_run(spark, out_dir)
    before = known_files(spark, out_dir, last)
    now = stored(file_states(corpus_lines).join(before, ["file_path", "n_lines", "digest"], "left"),
                 "file-states")
    changed = now.where("counted_in IS NULL").select("file_path")
    if last is not None and changed.isEmpty() and now.count() == before.count():
        return
    run = 0 if last is None else last + 1
    counts = file_term_counts(
        corpus_lines.join(broadcast_if_small(changed), "file_path", "left_semi"))
    kept = now.where("counted_in IS NOT NULL")
    if kept.select("counted_in").distinct().count() >= MAX_RUNS:
        counts = counts.unionByName(counts_of(kept, out_dir))
        now = now.withColumn("counted_in", F.lit(None).cast("bigint"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts/run={run}")
    now.withColumn("counted_in", F.coalesce("counted_in", F.lit(run))).write.mode(
        "overwrite").parquet(f"{out_dir}/files/run={run}")
    spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(
        f"{out_dir}/runs")


def index_update_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Update the index with the corpus as it is now, and return it.

    Returns ``term, doc_id, tf`` without the terms of the stop-word list. A document's files
    are added up, so one may change while the others stay.
    """
    out_dir = out_dir or fresh_dir(spark, "index_update_job")
    update_index(read_table(spark, tables_dir, CORPUS_LINES), out_dir)
    counts = counts_of(known_files(spark, out_dir, last_run(spark, out_dir)), out_dir)
    return tx.remove_stopwords(counts, cp.stopword_list(spark, tables_dir)).groupBy(
        "term", "doc_id").agg(F.sum("tf").cast("bigint").alias("tf"))
