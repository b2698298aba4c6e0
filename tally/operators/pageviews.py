"""Page-view log reports.

Every operator takes parsed records (see :func:`tally.sources.parse_pageviews`).
When ``line_key`` is given, the input may still hold copies of a line (rows
that landed twice) and the operator removes them itself, as late as its
semantics allow: after row filters and column pruning, so that the
de-duplicating shuffle carries as little as possible. Results that copies
cannot change (maxima, distinct tuples, distinct terms) skip that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import (
    UNDERSCORE, alnum_pieces, percent_decoded, utc_day, utc_hour, utf16_length)
from tally.operators.search import first_ranks
from tally.operators.text import rank_top

RECORD = ["project", "title", "views", "size_bytes"]
LISTED = ["dump_file", "line_no", "project", "title", "views", "size_bytes"]


def one_per_line(pv: DataFrame, line_key: Sequence[str] | None, columns: Sequence[str],
                 where: Column | None = None) -> DataFrame:
    """Filter, prune, then keep one row per line when copies may be present."""
    rows = pv if where is None else pv.where(where)
    if not line_key:
        return rows.select(*columns)
    key = list(line_key)
    rows = rows.select(*key, *[c for c in columns if c not in key])
    # Copies are equal in every column, and whole rows can be compared by hashing alone.
    return rows.distinct().select(*columns)


def first_records(pv: DataFrame, k: int = 10, line_key: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` records in file order (dump name, then line number).

    Every task first drops all but its first ``k`` lines and their copies, so the log is not
    shuffled to remove copies.
    """
    if line_key:
        place = F.dense_rank().over(Window.orderBy(*line_key))
        pv = pv.select(*LISTED).withColumn("_place", place).where(F.col("_place") <= k)
    return one_per_line(pv, line_key, LISTED).orderBy("dump_file", "line_no").limit(k)


def distinct_record_count(pv: DataFrame) -> DataFrame:
    """One row ``n_records``: distinct ``(project, title, views, size_bytes)`` tuples.

    Copies of a line cannot change the answer, so none are removed.
    """
    return pv.select(*RECORD).distinct().agg(F.count(F.lit(1)).alias("n_records"))


def page_size_stats(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """One row ``min_size, max_size, mean_size``.

    The mean is the exact sum (as ``decimal(38,0)``, which cannot overflow
    here) divided by the row count with integer division, truncated toward
    zero; no floating point. All three are null on an empty log.
    """
    rows = one_per_line(pv, line_key, ["size_bytes"])
    sums = rows.agg(
        F.min("size_bytes").alias("min_size"),
        F.max("size_bytes").alias("max_size"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    return sums.select(
        "min_size", "max_size",
        F.when(F.col("n") > 0, F.expr("total div n")).cast("bigint").alias("mean_size"),
    )


def mean_size(pv: DataFrame, line_key: Sequence[str] | None = None) -> Column:
    """The integer mean page size as a scalar subquery expression."""
    return page_size_stats(pv, line_key).select("mean_size").scalar()


def largest_pages(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Every record tied for the largest page size, each line once.

    The maximum is a scalar subquery; copies are removed only among the
    matching rows.
    """
    top = pv.select(F.max("size_bytes")).scalar()
    return one_per_line(pv, line_key, LISTED, F.col("size_bytes") == top)


def most_popular_largest_page(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """The most viewed of the largest records; ties by project, title, dump, line."""
    return largest_pages(pv, line_key).orderBy(
        F.desc("views"), "project", "title", "dump_file", "line_no").limit(1)


def longest_title_pages(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Every record tied for the longest title, measured in UTF-16 code units.

    Adds ``title_length``.
    """
    longest = pv.select(F.max(utf16_length(F.col("title")))).scalar()
    rows = one_per_line(pv, line_key, LISTED, utf16_length(F.col("title")) == longest)
    return rows.withColumn("title_length", utf16_length(F.col("title")))


def pages_at_least_mean_size(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Every record whose size is at least the truncated integer mean size."""
    return one_per_line(pv, line_key, LISTED, F.col("size_bytes") >= mean_size(pv, line_key))


def views_per_project(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Total views per exact project code: ``project, views``."""
    rows = one_per_line(pv, line_key, ["project", "views"])
    return rows.groupBy("project").agg(F.sum("views").cast("bigint").alias("views"))


def top_projects(pv: DataFrame, k: int = 10, line_key: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` projects with most views, ties by code: ``rank, project, views``."""
    totals = views_per_project(pv, line_key)
    return rank_top(totals, [F.desc("views"), F.asc("project")], k).select(
        "rank", "project", "views")


def leading_word(title: Column, word: str) -> Column:
    """True when ``title`` is ``word`` or ``word`` followed by a non-ASCII-letter.

    Literal and case-sensitive: for ``The``, ``The_Cat``, ``The2`` and ``The(``
    match; ``Theory`` and ``the_end`` do not.
    """
    n = len(word)
    follower = F.substring(title, n + 1, 1)
    return (title == F.lit(word)) | (
        title.startswith(word) & (F.length(title) > n) & ~follower.rlike(r"\A[A-Za-z]\z"))


def leading_word_title_count(pv: DataFrame, word: str = "The",
                             line_key: Sequence[str] | None = None,
                             exclude_prefix: str | None = None) -> DataFrame:
    """One row ``n_titles``: records whose title starts with ``word`` as a word.

    With ``exclude_prefix``, projects whose code starts with it are left out.
    """
    match = leading_word(F.col("title"), word)
    if exclude_prefix is not None:
        match = match & ~F.col("project").startswith(exclude_prefix)
    rows = one_per_line(pv, line_key, ["title"], match)
    return rows.agg(F.count(F.lit(1)).alias("n_titles"))


def leading_word_title_count_excluding(pv: DataFrame, word: str = "The",
                                       project_prefix: str = "en",
                                       line_key: Sequence[str] | None = None) -> DataFrame:
    """The leading-word count restricted to projects not starting with ``project_prefix``."""
    return leading_word_title_count(pv, word, line_key, exclude_prefix=project_prefix)


def single_view_percent(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """One row ``percent``: 100 * (records with one view) / (records); null if empty."""
    rows = one_per_line(pv, line_key, ["views"])
    sums = rows.agg(
        F.count_if(F.col("views") == 1).alias("ones"), F.count(F.lit(1)).alias("n"))
    return sums.select(
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("ones") / F.col("n")).alias("percent"))


def title_terms(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Lower-cased title pieces made only of ASCII letters and digits.

    Titles are lower-cased first (full Unicode rules: the Kelvin sign becomes
    ``k``), then split at every ``_``. Percent escapes are not decoded.
    Returns ``dump_file, line_no, pos int, term``.
    """
    rows = one_per_line(pv, line_key, ["dump_file", "line_no", "title"])
    return rows.select(
        "dump_file", "line_no",
        F.posexplode(alnum_pieces(F.lower(F.col("title")), UNDERSCORE)).alias("_i", "term"),
    ).select("dump_file", "line_no", (F.col("_i") + 1).cast("int").alias("pos"), "term")


def distinct_title_term_count(pv: DataFrame) -> DataFrame:
    """One row ``n_terms``: distinct title terms (copies of lines cannot change it)."""
    terms = title_terms(pv).select("term").distinct()
    return terms.agg(F.count(F.lit(1)).alias("n_terms"))


def title_term_counts(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Occurrences of each title term, not weighted by views: ``term, term_count``."""
    return title_terms(pv, line_key).groupBy("term").agg(
        F.count(F.lit(1)).alias("term_count"))


def top_title_terms(pv: DataFrame, k: int = 1, line_key: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent title terms: ``rank, term, term_count``."""
    counts = title_term_counts(pv, line_key)
    return rank_top(counts, [F.desc("term_count"), F.asc("term")], k).select(
        "rank", "term", "term_count")


def top_pages_per_project(pv: DataFrame, k: int = 3,
                          line_key: Sequence[str] | None = None) -> DataFrame:
    """Per project, the ``k`` most viewed titles: ``project, rank, title, views``.

    Ranked with ``row_number() <= k``, which Spark plans as a per-task group
    limit before the shuffle, so a hot project sends only ``k`` rows per task.
    """
    rows = one_per_line(pv, line_key, ["project", "title", "views"])
    pages = rows.groupBy("project", "title").agg(F.sum("views").cast("bigint").alias("views"))
    order = Window.partitionBy("project").orderBy(F.desc("views"), F.asc("title"))
    return (
        pages.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("project", "rank", "title", "views")
    )


def views_per_project_hour(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Per dump hour and project: ``dump_hour, project, views, n_lines``."""
    rows = one_per_line(pv, line_key, ["dump_hour", "project", "views"])
    return rows.groupBy("dump_hour", "project").agg(
        F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("n_lines"))


def duplicate_page_records(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """Records found on two or more distinct lines, with ``n_lines``."""
    rows = one_per_line(pv, line_key, RECORD)
    return (
        rows.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


def pageview_summary(pv: DataFrame, line_key: Sequence[str] | None = None,
                     word: str = "The", project_prefix: str = "en") -> DataFrame:
    """One-row report: distinct records, size statistics, projects, leading-word
    titles, single-view share and distinct title terms.

    Everything derives from one de-duplicated pass over the log. The per-line
    measures are one aggregation; the three distinct counts are one more: each
    line contributes its record, its project and its title terms as tagged
    keys, the keys are made distinct (combined in every task first) and
    counted per tag. Both aggregations read the same de-duplicating exchange.
    """
    rows = one_per_line(pv, line_key, ["project", "title", "views", "size_bytes"])
    match = leading_word(F.col("title"), word)
    base = rows.agg(
        F.min("size_bytes").alias("min_size"),
        F.max("size_bytes").alias("max_size"),
        F.sum(F.col("size_bytes").cast("decimal(38,0)")).alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(match).alias("the_titles"),
        F.count_if(match & ~F.col("project").startswith(project_prefix)).alias("the_titles_non_en"),
        F.count_if(F.col("views") == 1).alias("ones"),
    )
    # Fields hold no spaces, so the space-joined fields identify a record.
    record = F.concat_ws(" ", "project", "title", F.col("views").cast("string"),
                         F.col("size_bytes").cast("string"))
    terms = F.transform(alnum_pieces(F.lower(F.col("title")), UNDERSCORE),
                        lambda t: F.struct(F.lit(3).alias("tag"), t.alias("key")))
    keys = rows.select(F.explode(F.concat(
        F.array(F.struct(F.lit(1).alias("tag"), record.alias("key")),
                F.struct(F.lit(2).alias("tag"), F.col("project").alias("key"))),
        terms)).alias("k")).select("k.tag", "k.key").distinct()
    counts = keys.agg(F.struct(*[
        F.count_if(F.col("tag") == tag).cast("bigint").alias(f"n{tag}") for tag in (1, 2, 3)
    ])).scalar()

    def distinct_count(tag: int) -> Column:
        return F.coalesce(counts[f"n{tag}"], F.lit(0))

    return base.select(
        distinct_count(1).cast("bigint").alias("distinct_records"),
        "min_size", "max_size",
        F.when(F.col("n") > 0, F.expr("total div n")).cast("bigint").alias("mean_size"),
        distinct_count(2).cast("bigint").alias("n_projects"),
        F.col("the_titles").cast("bigint").alias("the_titles"),
        F.col("the_titles_non_en").cast("bigint").alias("the_titles_non_en"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("ones") / F.col("n")).alias("single_view_percent"),
        distinct_count(3).cast("bigint").alias("distinct_title_terms"),
    )


def trending_pages(pv: DataFrame, k: int = 10, line_key: Sequence[str] | None = None) -> DataFrame:
    """Per UTC day and project, the ``k`` pages whose views grew most over the day before.

    A page without a line on the day before had 0 views then. The log's first day is left out.
    Each view is counted for its own day and as the past of the next one, so days need no join.
    Returns day, project, rank, title, views, prev_views and growth.
    """
    rows = one_per_line(pv, line_key, ["dump_hour", "project", "title", "views"]).withColumn(
        "day", utc_day(F.col("dump_hour")))
    daily = rows.groupBy("day", "project", "title").agg(F.sum("views").cast("bigint").alias("views"))
    none = F.lit(None).cast("bigint")
    both = daily.select("project", "title", F.inline(F.array(
        F.struct("day", "views", none.alias("prev_views")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("views"),
                 F.col("views").alias("prev_views")))))
    pages = both.groupBy("day", "project", "title").agg(
        F.max("views").alias("views"), F.coalesce(F.max("prev_views"), F.lit(0)).alias("prev_views"))
    first_day = pv.select(F.min(utc_day(F.col("dump_hour")))).scalar()
    grown = pages.withColumn("growth", F.col("views") - F.col("prev_views")).where(
        (F.col("growth") > 0) & (F.col("day") > first_day))
    return first_ranks(grown, ["day", "project"], [F.desc("growth"), F.asc("title")], k).select(
        "day", "project", "rank", "title", "views", "prev_views", "growth")


def daily_pages(pv: DataFrame, line_key: Sequence[str] | None = None) -> DataFrame:
    """One row per UTC day, project and page, with its views hour by hour.

    Percent-encoded and plain spellings of a title are one page. Returns day, project, page,
    views, n_titles (spellings) and hours, an array of hour and views.
    """
    rows = one_per_line(pv, line_key, ["dump_hour", "project", "title", "views"])
    hourly = rows.groupBy("dump_hour", "project", "title").agg(F.sum("views").alias("views"))
    spelled = hourly.select(
        utc_day(F.col("dump_hour")).alias("day"), "project",
        percent_decoded(F.col("title")).alias("page"), utc_hour(F.col("dump_hour")).alias("hour"),
        "title", "views")
    per_hour = spelled.groupBy("day", "project", "page", "hour").agg(
        F.sum("views").cast("bigint").alias("views"), F.collect_set("title").alias("titles"))
    hour = F.struct("hour", "views")
    return per_hour.groupBy("day", "project", "page").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("titles")))).cast("bigint").alias("n_titles"),
        F.array_sort(F.collect_list(hour)).alias("hours"))


def traffic_alerts(pv: DataFrame, hours: DataFrame, factor: float = 3.0, min_usual: float = 10.0,
                   line_key: Sequence[str] | None = None) -> DataFrame:
    """Hours in which a project's views were ``factor`` times above or below the usual.

    ``hours`` lists every ``dump_hour`` of the log once. Usual is the median of the project's
    views in all other hours at the same UTC time of day, 0 where it has no line, so outages
    show too. Projects below ``min_usual`` are left out. Returns dump_hour, project, views, usual.
    """
    if factor <= 1 or min_usual <= 0:
        raise ValueError("factor must be above 1 and min_usual above 0")
    time_of_day = F.pmod(F.unix_seconds("dump_hour"), F.lit(86400)).alias("time_of_day")
    # One value for each day of the log.
    days = hours.groupBy(time_of_day).agg(F.collect_set("dump_hour").alias("days"))
    seen = views_per_project_hour(pv, line_key).groupBy("project", time_of_day).agg(
        F.collect_list(F.struct("views", "dump_hour")).alias("seen"))
    ranked = seen.join(days, "time_of_day").selectExpr("project", """array_sort(concat(seen,
        transform(array_except(days, seen.dump_hour), d -> struct(0L AS views, d AS dump_hour))))
        AS ranked""").where(F.size("ranked") > 1)
    # Without itself, the values behind an hour move up by one place.
    others = "(size(ranked) - 1)"
    low, high = (f"ranked[{at} + IF({at} >= i, 1, 0)].views"
                 for at in (f"(({others} - 1) div 2)", f"({others} div 2)"))
    return ranked.selectExpr("project", f"""inline(transform(ranked, (h, i) -> struct(
        h.dump_hour AS dump_hour, h.views AS views,
        (CAST({low} AS DOUBLE) + {high}) / 2 AS usual)))""").where(
        (F.col("usual") >= min_usual) & ((F.col("views") >= factor * F.col("usual"))
                                         | (factor * F.col("views") <= F.col("usual")))
    ).select("dump_hour", "project", "views", "usual")
