"""Hourly per-project views kept current as dump shards land.

Two jobs maintain them. :func:`hourly_views_late_merge` counts shards whose lines never
change, however late they land and in however many parts.
:func:`hourly_views_corrections_job` also takes corrections: a shard may land again with
other lines, which then replace the ones counted so far.

Both store hourly totals per shard (see :mod:`tally.plans.shards`). The views of an hour are
the sum over its shards: a few hundred rows for each, whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import shards
from tally.session import fresh_dir, read_if_written, stored
from tally.sources import parse_pageviews, read_table
from tally.sources.pageviews import LINE_KEY, malformed_reason, record_fields
from tally.sources.tables import PAGECOUNT_LANDINGS, PAGECOUNT_LINES

KEY = ["dump_hour", "project"]


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Views, lines and latest landing per shard, hour and project of raw dump lines."""
    one_per_line = parse_pageviews(lines, columns=[shards.SHARD, *KEY, "views", "loaded_at"],
                                   carry=["loaded_at"])
    return one_per_line.groupBy(shards.SHARD, *KEY).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("loaded_at").alias("last_loaded_at"))


def hourly_views_late_merge(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Count every shard with newly landed lines into the hourly table, and return the table.

    A run reads the lines of these shards alone and replaces their totals, so that shards
    may land days late and in parts, and copies of a line in any part count once. What was
    counted is recorded in ``landed``. Returns ``dump_hour, project, views, n_lines,
    last_loaded_at``.
    """
    out_dir = out_dir or fresh_dir(spark, "hourly_views_late_merge")
    lines = read_table(spark, tables_dir, PAGECOUNT_LINES)
    arrived = shards.arrivals(lines, f"{out_dir}/landed")
    totals = hourly_totals(shards.of_shards(lines, arrived))
    if not arrived.isEmpty():
        shards.replace_shards(totals, f"{out_dir}/shard_totals")
        arrived.write.mode("append").parquet(f"{out_dir}/landed")
    return shards.read_shards(totals, f"{out_dir}/shard_totals").groupBy(*KEY).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.max("last_loaded_at").alias("last_loaded_at"))


def line_versions(landings: DataFrame) -> DataFrame:
    """The version of every dump line that counts: the one landed last.

    Versions without a landing time come before all others, and of two that landed at the
    same time the one with the greater ``landing_id`` is later. A malformed version counts
    too, as nothing but a ``reason``; it keeps its raw ``line``.
    """
    reason = malformed_reason()
    fields = [F.when(reason.isNull(), field).alias(name) for name, field in record_fields().items()]
    version = F.struct("landed_at", "landing_id", "dump_hour", *fields, reason.alias("reason"),
                       F.when(reason.isNotNull(), F.col("line")).alias("line"))
    return latest(landings.select(*LINE_KEY, version.alias("version")))


def latest(versions: DataFrame) -> DataFrame:
    """The greatest ``version`` of each line; its first fields say when it landed."""
    return versions.groupBy(*LINE_KEY).agg(F.max("version").alias("version"))


def hourly_views_corrections_job(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Merge every landing not merged yet into the hourly views, and return them.

    A landing brings some or all lines of a shard, for the first time or again. Under
    ``out_dir``, ``lines`` holds the version of each line that counts, parsed, with the reason
    where it is malformed (:func:`quarantined_lines`). A merge compares new lines with the
    stored ones of the same shards, keeps whichever landed last, and counts these shards
    again, which takes back what replaced lines had added. The order of merges does not
    matter, and old landings need not be kept. ``merged`` records the landings done; one that
    was merged but not recorded before a stop changes nothing the second time.

    Returns ``dump_hour, project, views, n_lines`` for each hour and project with a line.
    """
    out_dir = out_dir or fresh_dir(spark, "hourly_views_corrections_job")
    landings = read_table(spark, tables_dir, PAGECOUNT_LANDINGS)
    merged = read_if_written(spark, f"{out_dir}/merged")
    if merged is not None:
        landings = landings.join(merged, "landing_id", "left_anti")
    new_ids = stored(landings.select("landing_id").distinct(), "landings")
    if not new_ids.isEmpty():
        merge_landings(landings, out_dir)
        new_ids.write.mode("append").parquet(f"{out_dir}/merged")
    return corrected_views(landings, out_dir)


def corrected_views(landings: DataFrame, out_dir: str) -> DataFrame:
    """Hourly views from the totals that :func:`merge_landings` keeps.

    ``landings`` only gives the columns while nothing has been merged yet.
    """
    totals = shards.read_shards(shard_views(line_versions(landings)), f"{out_dir}/shard_totals")
    return totals.where("project IS NOT NULL").groupBy(*KEY).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("n_lines").cast("bigint").alias("n_lines"))


def merge_landings(landings: DataFrame, out_dir: str) -> None:
    """Bring the stored lines and totals of the shards in ``landings`` up to date."""
    new = stored(line_versions(landings), "new-versions")
    before = shards.of_shards(shards.read_shards(new, f"{out_dir}/lines"), new)
    # Written aside first, as the partitions that are read here are replaced next.
    now = stored(latest(before.unionByName(new)), "line-versions")
    shards.replace_shards(now, f"{out_dir}/lines")
    shards.replace_shards(shard_views(now), f"{out_dir}/shard_totals")


def shard_views(versions: DataFrame) -> DataFrame:
    """Views and lines per shard, hour and project.

    Malformed lines are counted under no project, so every shard has a row that replaces
    its old ones.
    """
    return versions.groupBy(shards.SHARD, "version.dump_hour", "version.project").agg(
        F.sum("version.views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("n_lines"))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines whose counting version is malformed: ``dump_file, line_no, line, reason``."""
    return shards.read_all(spark, f"{out_dir}/lines").where("version.reason IS NOT NULL").select(
        shards.SHARD, "line_no", "version.line", "version.reason")
