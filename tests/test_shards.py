"""Jobs over dump shards that land in parts, late, again and corrected."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tally.plans import hourly, jobs
from tally.plans import pageviews as pp
from tally.session import fresh_dir
from tally.streaming import jobs as streams

from table_checks import duck_rows, rows_of


def test_load_job_is_safe_to_run_again(spark, sf):
    out = fresh_dir(spark, "load")
    first = rows_of(jobs.pageview_load_job(spark, sf, out))
    again = rows_of(jobs.pageview_load_job(spark, sf, out))
    assert first == again == rows_of(pp.pageview_parse(spark, sf))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == pp.pageview_malformed_lines(spark, sf).count()


@pytest.mark.parametrize("job", [jobs.pageview_load_job, hourly.hourly_views_late_merge])
def test_shards_that_land_in_parts(spark, tiny, job):
    lines = spark.read.parquet(f"{tiny}/pagecount_lines.parquet")
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "job")
    part = F.pmod(F.xxhash64("dump_file", "line_no"), F.lit(3))
    for i in range(3):  # some lines of every shard, with some copies of the part before
        lines.where(part.isin(i, i - 1) if i == 2 else part == i).write.mode("append").parquet(
            f"{landing}/pagecount_lines.parquet")
        if i != 1:
            job(spark, landing, out).count()
    got = rows_of(job(spark, landing, out))
    assert got == rows_of(job(spark, tiny))
    want = pp.pageview_parse if job is jobs.pageview_load_job else pp.views_per_project_hour
    assert [row[:4] for row in got] == [row[:4] for row in rows_of(want(spark, tiny))]


def test_corrections_match_sql(spark, sf, same_as_sql):
    out = fresh_dir(spark, "corrections")
    same_as_sql(hourly.hourly_views_corrections_job(spark, sf, out),
                pp.HOURLY_VIEWS_CORRECTIONS_SQL, sf)
    same_as_sql(hourly.hourly_views_corrections_job(spark, sf, out),
                pp.HOURLY_VIEWS_CORRECTIONS_SQL, sf)


def made_up_landings(seed):
    """Invented landings: whole shards, stretches, corrections, malformed lines and ties."""
    rnd, start = random.Random(seed), datetime(2026, 3, 9)
    for landing_id in range(12):
        shard = rnd.randrange(3)
        landed = rnd.choice([None, *range(4)])
        at = None if landed is None else start + timedelta(hours=landed)
        first = rnd.randrange(1, 4)
        for line_no in range(first, first + rnd.randrange(1, 5)):
            line = rnd.choice([f"{rnd.choice('ab')} T {rnd.randrange(9)} 5"] * 4 + ["a T x 5", ""])
            for _ in range(rnd.choice([1, 1, 2])):
                yield landing_id, f"00{shard}", line_no, line, start + timedelta(hours=shard), at


SCHEMA = ("landing_id long, dump_file string, line_no long, line string, dump_hour timestamp, "
          "landed_at timestamp")


@pytest.mark.parametrize("seed", range(2))
def test_corrections_in_any_order_and_after_a_stop(spark, seed):
    rows = list(made_up_landings(seed))
    counting = {}
    for row in rows:
        order = (row[5] is not None, row[5] or 0, row[0])
        counting[row[1:3]] = max(counting.get(row[1:3], (order, row)), (order, row))
    want, bad = {}, set()
    for _, (_, shard, line_no, line, hour, _) in counting.values():
        fields = line.split(" ")
        if len(fields) == 4 and fields[2].isdigit():
            views, n = want.get((hour, fields[0]), (0, 0))
            want[hour, fields[0]] = views + int(fields[2]), n + 1
        else:
            bad.add((shard, line_no, line))

    ids = sorted({row[0] for row in rows})
    random.Random(seed).shuffle(ids)
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "corrections")
    for some in (ids[:4], ids[4:7], ids[7:]):
        batch = spark.createDataFrame([row for row in rows if row[0] in some], SCHEMA)
        batch.write.mode("append").parquet(f"{landing}/pagecount_landings.parquet")
        if some == ids[4:7]:  # stopped after the merge, before it was recorded
            hourly.merge_landings(batch, out)
        got = hourly.hourly_views_corrections_job(spark, landing, out).collect()
        streamed = rows_of(streams.stream_hourly_corrections(spark, landing, f"{out}-stream", 1))
        assert streamed == rows_of(hourly.hourly_views_corrections_job(spark, landing, out))
    assert {(r.dump_hour, r.project): (r.views, r.n_lines) for r in got} == want
    assert {tuple(r)[:3] for r in hourly.quarantined_lines(spark, out).collect()} == bad
