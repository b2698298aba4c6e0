from pyspark.sql import functions as F

from tally import session
from tally.plans import corpus as cp
from tally.plans import itemsets as ip
from tally.plans import pageviews as pp
from tally.session import fresh_dir
from tally.streaming import jobs as streams
from tally.streaming import upsert

from table_checks import duck_rows, rows_of


def test_stream_views_equal_batch_and_survive_restart(spark, sf):
    out = fresh_dir(spark, "stream")
    first = rows_of(streams.stream_views_per_project(spark, sf, out))
    again = rows_of(streams.stream_views_per_project(spark, sf, out))
    assert first == again == rows_of(pp.views_per_project(spark, sf))


def test_stream_term_counts_and_item_support(spark, sf):
    assert rows_of(streams.stream_term_counts(spark, sf)) == rows_of(cp.term_counts(spark, sf))
    out = fresh_dir(spark, "items")
    assert rows_of(streams.stream_item_support(spark, sf, out)) == rows_of(ip.item_support(spark, sf))
    assert spark.read.parquet(f"{out}/quarantine").count() == ip.incident_quarantine(spark, sf).count()


def test_hourly_stream_with_lateness(spark, sf):
    out = fresh_dir(spark, "hourly")
    got = rows_of(streams.stream_hourly_views_watermark(spark, sf, 6, out))
    assert got == duck_rows(pp.STREAM_HOURLY_VIEWS_WATERMARK_SQL, sf)
    # Hours emitted as closed carry their final totals, each exactly once.
    closed = rows_of(spark.read.parquet(f"{out}/closed_hours"))
    assert len({r[:2] for r in closed}) == len(closed)
    assert set(closed) <= set(got)
    wide = rows_of(streams.stream_hourly_views_watermark(spark, sf, 24 * 365))
    assert wide == rows_of(pp.views_per_project_hour(spark, sf))


def test_hourly_stream_closes_hours_as_shards_land(spark, sf):
    # Land the dump table again as separate files, one group of shards per
    # file, in landing order (backfilled shards first).
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf}/pagecount_lines.parquet")
    order = (lines.groupBy("dump_file").agg(F.min("loaded_at").alias("landed"))
             .orderBy(F.col("landed").asc_nulls_first(), "dump_file").collect())
    landing = fresh_dir(spark, "landing")
    groups = [order[i:i + 40] for i in range(0, len(order), 40)]
    for group in groups:
        names = [r.dump_file for r in group]
        lines.where(F.col("dump_file").isin(names)).coalesce(1).write.mode("append").parquet(
            f"{landing}/pagecount_lines.parquet")
    out = fresh_dir(spark, "hourly")
    views = rows_of(streams.stream_views_per_project(spark, landing, files_per_batch=1))
    assert views == rows_of(pp.views_per_project(spark, sf))
    got = rows_of(streams.stream_hourly_views_watermark(spark, landing, 6, out, files_per_batch=1))
    assert got == duck_rows(pp.STREAM_HOURLY_VIEWS_WATERMARK_SQL, sf)
    closed = rows_of(spark.read.parquet(f"{out}/closed_hours"))
    assert closed and len({r[:2] for r in closed}) == len(closed)
    assert set(closed) <= set(got)


def test_copies_and_shards_in_any_order_of_files(spark):
    # Invented dump lines: a copy in a later file, an on-time shard read last, a backfilled
    # shard, and one that landed too late.
    from datetime import datetime, timedelta

    start = datetime(2026, 3, 1)
    schema = ("dump_file string, line_no bigint, line string, dump_hour timestamp, "
              "loaded_at timestamp")

    def shard(name, hour, landed, views):
        at = None if landed is None else start + timedelta(hours=landed)
        return (name, 1, f"en Page {views} 10", start + timedelta(hours=hour), at)

    files = [[shard("a", 0, 1.5, 5)], [shard("b", 20, 21, 1), shard("late", 0, 9, 100)],
             [shard("a", 0, 1.5, 5), shard("c", 0, None, 7)], [shard("d", 0, 2, 3)]]
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "hourly")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            f"{landing}/pagecount_lines.parquet")
        if i in (1, 3):  # a stop between two runs
            hourly = streams.stream_hourly_views_watermark(spark, landing, 6, out,
                                                           files_per_batch=1).collect()
    assert sorted((r.views, r.n_lines) for r in hourly) == [(1, 1), (15, 3)]
    totals = streams.stream_views_per_project(spark, landing, files_per_batch=1).collect()
    assert [(r.project, r.views) for r in totals] == [("en", 116)]


def test_batches_write_only_their_keys(spark, monkeypatch):
    # Counts made up for the test; batch 2 is replayed after a stop, and batch 3 merges the table.
    monkeypatch.setattr(upsert, "MERGE_AFTER", 2)
    table, schema = fresh_dir(spark, "counts"), "key string, n bigint"
    take = upsert.upsert_batch(table, ["key"])
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("c", 9)], [("b", 5), ("a", 3), (None, 4)], []]
    written = []
    for batch_id in (0, 1, 2, 2, 3, 4):
        rows = [("c", 1)] if len(written) == 3 else batches[batch_id]
        take(spark.createDataFrame(rows, schema), batch_id)
        written.append(spark.read.parquet(f"{table}/v={batch_id}").count())
    assert written == [3, 1, 1, 1, 4, 0]
    got = upsert.read_table(spark, table, ["key"], spark.createDataFrame([], schema))
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [("a", 3), ("b", 5), ("c", 1), (None, 4)], schema))


def test_tasks_that_remove_copies_grow_in_number_not_in_size(spark, monkeypatch):
    # Invented dump lines, 40 of them and a copy of each, in one file.
    from datetime import datetime

    lines = [(f"dump-{i % 4}", i, f"en Page {i} 10", datetime(2026, 3, 1, i % 4), None) for i in range(40)]
    landing, tasks = fresh_dir(spark, "landing"), []
    spark.createDataFrame(lines * 2, "dump_file string, line_no bigint, line string, dump_hour timestamp, "
                          "loaded_at timestamp").coalesce(1).write.parquet(f"{landing}/pagecount_lines.parquet")

    def seen(*args):
        tasks.append(session.dealt(*args))
        return tasks[-1]

    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(streams, "dealt", seen)
    got = streams.stream_views_per_project(spark, landing).collect()
    assert [(r.project, r.views) for r in got] == [("en", sum(range(40)))]
    hourly = streams.stream_hourly_views_watermark(spark, landing).collect()
    assert sorted((r.views, r.n_lines) for r in hourly) == [(sum(range(h, 40, 4)), 10) for h in range(4)]
    assert [df.rdd.getNumPartitions() for df in tasks] == [40, 40]


def test_lines_of_one_hour_are_stored_by_several_tasks(spark, monkeypatch):
    # Invented dump lines of a single hour, in one file.
    from datetime import datetime

    lines = [("dump", i, f"en Page {i} 10", datetime(2026, 3, 1), None) for i in range(400)]
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "hourly")
    spark.createDataFrame(lines, "dump_file string, line_no bigint, line string, dump_hour timestamp, "
                          "loaded_at timestamp").coalesce(1).write.parquet(f"{landing}/pagecount_lines.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    hourly = streams.stream_hourly_views_watermark(spark, landing, out_dir=out).collect()
    assert [(r.views, r.n_lines) for r in hourly] == [(sum(range(400)), 400)]
    files = spark.read.parquet(f"{out}/lines").groupBy(F.input_file_name()).count()
    assert max(r["count"] for r in files.collect()) <= 20
