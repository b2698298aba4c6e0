"""Continuous counting jobs over the landing tables.

Every job reads its landing table as a file stream (new files are picked up
as they land), so the same code serves a one-off catch-up run and a
long-running job. The returned DataFrame is the current result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import itemsets as im
from tally.operators import text as tx
from tally.plans import hourly
from tally.session import dealt, dealt_in_order, fresh_dir
from tally.sources import basket_quarantine, read_corpus, read_int_baskets
from tally.sources.pageviews import LINE_KEY, malformed_reason, parse_pageviews
from tally.sources.tables import (
    BASKET_LINES, CORPUS_LINES, PAGECOUNT_LANDINGS, PAGECOUNT_LINES)
from tally.sources.tables import read_table as read_landings
from tally.streaming.upsert import (
    read_table,
    run_append,
    run_available,
    upsert_batch,
)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table ``<tables_dir>/<name>.parquet`` as a file stream.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of part files is streamed directly.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or fresh_dir(spark, name)
    return f"{out_dir}/table", f"{out_dir}/checkpoint"


def _hourly_stream(spark: SparkSession, tables_dir: str, out_dir: str, counted: Column,
                   files_per_batch: int | None) -> DataFrame:
    """Keep ``dump_hour, project, views, n_lines`` current as dump lines stream in.

    Each micro-batch stores its parsed lines by hour under its own id, then
    counts the hours that it touched again from all lines stored for them.
    Copies of a line count once wherever they landed, files may come in any
    order, and a batch that is replayed after a stop replaces what it had
    written. ``counted`` tells which lines count.
    """
    table, stored = f"{out_dir}/table", f"{out_dir}/lines"
    replace_hours = upsert_batch(table, ["dump_hour"])

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = parse_pageviews(batch, columns=[*LINE_KEY, "dump_hour", "loaded_at", "project", "views"],
                                 carry=["loaded_at"], dedupe=False)
        # A task sorts its lines by hour before it writes them.
        dealt_in_order(parsed, batch.count(), "dump_hour", *LINE_KEY).write.mode(
            "overwrite").partitionBy("dump_hour").parquet(f"{stored}/batch={batch_id}")
        schema = ("dump_file string, line_no bigint, loaded_at timestamp, project string, "
                  "views bigint, batch bigint, dump_hour timestamp")
        lines = session.read.schema(schema).parquet(stored).where(F.col("batch") <= batch_id)
        touched = lines.where(F.col("batch") == batch_id).select("dump_hour").distinct()
        again = lines.join(touched, "dump_hour", "left_semi").where(counted).drop("batch")
        # Copies meet before they are removed, so that no task holds all lines of a file split.
        counts = (dealt(again, lines.count(), *LINE_KEY)
                  .distinct().groupBy("dump_hour", "project").agg(
                      F.sum("views").cast("bigint").alias("views"),
                      F.count(F.lit(1)).alias("n_lines")))
        replace_hours(counts, batch_id)

    lines = stream_table(spark, tables_dir, PAGECOUNT_LINES, files_per_batch)
    run_available(lines, f"{out_dir}/checkpoint", take, output_mode="append")
    schema = "dump_hour timestamp, project string, views bigint, n_lines bigint"
    return read_table(spark, table, ["dump_hour"], spark.createDataFrame([], schema))


def stream_views_per_project(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Views per project, kept current as dump lines stream in: ``project, views``.

    Lines are parsed by the page-view rules, malformed ones are skipped, and a
    line that landed more than once counts once. Totals are kept by hour, so a
    new file only touches the hours that it holds.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_views_per_project")
    hourly = _hourly_stream(spark, tables_dir, out_dir, F.lit(True), files_per_batch)
    return hourly.groupBy("project").agg(F.sum("views").cast("bigint").alias("views"))


def stream_hourly_views_watermark(spark: SparkSession, tables_dir: str, lateness_hours: float = 6,
                                  out_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Hourly views per project, closing each hour ``lateness_hours`` after it ends.

    A line counts when its shard landed no later than ``dump_hour + 1 hour +
    lateness``; backfilled lines without a landing time count. What decides is
    when a shard landed, not when its file is read. Later lines go to the side
    output ``late`` under ``out_dir``.

    An hour is closed when some shard has landed after its limit. Closed hours
    are appended to ``closed_hours`` once, at the end of the run that has read
    all files present, with their backfilled lines. Returns the current table:
    ``dump_hour, project, views, n_lines``.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_hourly_views_watermark")
    limit = F.expr("INTERVAL 1 HOUR") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(int(round(lateness_hours * 60))), F.lit(0))
    closes = F.col("dump_hour") + limit
    on_time = F.col("loaded_at").isNull() | (F.col("loaded_at") <= closes)

    late = stream_table(spark, tables_dir, PAGECOUNT_LINES, files_per_batch).where(
        malformed_reason().isNull() & ~on_time)
    run_append(late, f"{out_dir}/late_checkpoint", f"{out_dir}/late")
    hourly = _hourly_stream(spark, tables_dir, out_dir, on_time, files_per_batch)

    newest = spark.read.schema("loaded_at timestamp").parquet(f"{out_dir}/lines").agg(F.max("loaded_at").alias("newest"))
    closed = hourly.join(F.broadcast(newest), closes < F.col("newest")).drop("newest")
    emitted = f"{out_dir}/closed_hours"
    # The first write makes the folder that later runs compare with.
    hourly.limit(0).write.mode("append").parquet(emitted)
    done = spark.read.schema(hourly.schema).parquet(emitted).select("dump_hour").distinct()
    closed.join(done, "dump_hour", "left_anti").write.mode("append").parquet(emitted)
    return hourly


def stream_hourly_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Hourly views per project that follow corrections while landings stream in.

    Each micro-batch is merged as :func:`tally.plans.hourly.merge_landings` describes, so a
    shard may land in parts, late, again or corrected, in any order of files, and a batch that
    is replayed after a stop changes nothing. Returns ``dump_hour, project, views, n_lines``.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_hourly_corrections")
    landings = stream_table(spark, tables_dir, PAGECOUNT_LANDINGS, files_per_batch)
    run_available(landings, f"{out_dir}/checkpoint",
                  lambda batch, _: hourly.merge_landings(batch, out_dir), output_mode="append")
    return hourly.corrected_views(read_landings(spark, tables_dir, PAGECOUNT_LANDINGS), out_dir)


def stream_term_counts(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Corpus term counts kept current as corpus lines stream in: ``term, term_count``.

    The stream checkpoint makes every landed file count exactly once across
    restarts.
    """
    table, checkpoint = _folders(spark, "stream_term_counts", out_dir)
    lines = stream_table(spark, tables_dir, CORPUS_LINES)
    counts = tx.term_counts(tx.tokenize(read_corpus(lines), positions=False))
    run_available(counts, checkpoint, upsert_batch(table, ["term"]))
    return read_table(spark, table, ["term"],
                      spark.createDataFrame([], "term string, term_count bigint"))


def stream_item_support(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Incident item support kept current as basket lines stream in.

    Lines with a non-integer item stream to the side output ``quarantine``.
    Returns ``item, support_count``.
    """
    out_dir = out_dir or fresh_dir(spark, "stream_item_support")
    lines = stream_table(spark, tables_dir, BASKET_LINES)
    run_append(basket_quarantine(lines, "incidents"), f"{out_dir}/quarantine_checkpoint",
               f"{out_dir}/quarantine")
    support = im.item_support(read_int_baskets(lines, "incidents"))
    run_available(support, f"{out_dir}/checkpoint", upsert_batch(f"{out_dir}/table", ["item"]))
    return read_table(spark, f"{out_dir}/table", ["item"],
                      spark.createDataFrame([], "item bigint, support_count bigint"))
