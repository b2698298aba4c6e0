"""Removal of boilerplate lines by the number of sites that they stand on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import stored

# Relative error of the sketches, with a wide margin: estimates this near the limit are recounted.
SKETCH_MARGIN = 0.1


def lines_of(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text, source) as doc, line_no, site and hash.

    Lines are compared without the white space around them; blank ones are left out.
    """
    line = F.btrim("line", F.lit(" \t\n\x0b\f\r"))
    return (docs.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").alias("doc"), F.col("source").cast("string").alias("site"),
                    F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(line != "")
            .select("doc", "line_no", "site", F.xxhash64(line, F.reverse(line)).alias("hash")))


def widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Every copy of the lines that stand on ``min_sites`` different sites or more.

    Each line's sites are gathered in a HyperLogLog sketch, merged across
    tasks. Where the estimate is within a tenth of the limit, the sites are
    counted exactly. Returns doc and line_no of each copy, hash, and first, the
    place (doc, line_no) of the line's first copy. A null source is no site.

    The sketches' result and the copies found with it are stored, so that the
    planner knows their size and moves all lines only if there are too many of
    them to send around.
    """
    lines = lines_of(docs)
    spread = stored(lines.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
        F.min(F.struct("doc", "line_no")).alias("first")).where(
        F.col("sites") >= min_sites * (1 - SKETCH_MARGIN)), "widespread-lines")
    copies = stored(lines.join(spread, "hash"), "widespread-copies")
    near = F.col("sites") <= min_sites * (1 + SKETCH_MARGIN)
    exact = (copies.where(near & F.col("site").isNotNull())
             .select("hash", "site").distinct().groupBy("hash").count()
             .where(F.col("count") >= min_sites).select("hash"))
    columns = ["doc", "line_no", "hash", "first"]
    return copies.where(~near).select(*columns).union(
        copies.where(near).join(exact, "hash", "left_semi").select(*columns))


def without_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove lines of any length that stand on ``min_sites`` sites or more from ``docs``.

    The first copy of such a line, by doc_id and line, stays, so that text
    which was copied as a whole is not lost. All rows and columns are kept;
    text loses the lines, and n_chars, if there, is set to its new length. Texts
    that are null, and rows without a doc_id, stay as they are.
    """
    drop = (widespread_lines(docs, min_sites)
            .where(F.struct("doc", "line_no") != F.col("first"))
            .groupBy("doc").agg(F.collect_set("line_no").alias("drop"))
            # Shuffled at every size, without sorting the texts.
            .hint("shuffle_hash"))
    # Whole rows are carried in one column, so that their names cannot clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"),
                                 lambda _, i: ~F.array_contains("drop", i)), "\n")
    joined = rows.join(drop, rows["id"] == drop["doc"], "left").select(
        "row", "drop", F.when(F.col("drop").isNotNull(), kept).alias("kept"))
    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    return joined.select(
        F.when(F.col("drop").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")
