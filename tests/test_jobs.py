import uuid

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tally import session
from tally.plans import corpus as cp
from tally.plans import itemsets as ip
from tally.plans import jobs, reports
from tally.session import fresh_dir
from tally.sinks import read_back
from tally.sources import read_stopwords

from table_checks import rows_of


def test_index_lines_and_totals(spark, sf):
    out = fresh_dir(spark, "index")
    rows = jobs.inverted_index_job(spark, sf, out)
    written = read_back(spark, f"{out}/index_lines").orderBy("ord").collect()
    v = rows.count()
    assert [r.ord for r in written] == list(range(1, v + 1))
    first = rows.where(F.col("term_id") == 1).first()
    assert written[0].line == f"1\t{first.term}\t{', '.join(first.doc_ids)}"
    summary = {r.output: r.line for r in jobs.index_summary(spark, out).collect()}
    u = cp.single_doc_term_count(spark, sf).first().n_terms
    assert summary == {"count": f"Total\t{v}", "uniqfiles": f"Total\t{u}",
                       "uniq_total": f"Total Uniq:  {u}"}


def test_counted_index_lines(spark, sf):
    out = fresh_dir(spark, "counted")
    rows = jobs.counted_index_job(spark, sf, out)
    row = rows.where(F.col("term_id") == 2).first()
    line = read_back(spark, f"{out}/index_lines").where(F.col("ord") == 2).first().line
    postings = ", ".join(f"{p.doc_id} #{p.tf}" for p in row.postings)
    assert line == f"2\t{row.term}\t{postings}"


def test_itemset_lines(spark, sf):
    son = {r.line for r in jobs.write_son_itemsets(spark, sf).collect()}
    assert son == {f"[{', '.join(map(str, r.itemset))}]\t{r.support_count}"
                   for r in ip.son(spark, sf).collect()}
    apriori = {r.line for r in jobs.write_apriori_itemsets(spark, sf, min_support=0.4).collect()}
    expected = {f"[{', '.join(map(str, r.itemset))}]  ({repr(r.support)} {r.support_count})"
                for r in ip.apriori(spark, sf, 0.4).collect()}
    assert apriori == expected
    fp = {r.line for r in jobs.write_fp_growth_itemsets(spark, sf).collect()}
    assert fp == {f"{' '.join(r.itemset)}:{r.support_count}" for r in ip.fp_growth(spark, sf).collect()}


@pytest.mark.parametrize("job", [
    reports.association_rules_job,
    jobs.fp_growth_job,
    jobs.write_fp_growth_itemsets,
], ids=lambda job: job.__name__)
def test_pantry_jobs_bound_the_baskets_of_a_task(spark, monkeypatch, job):
    # Made-up baskets, all in one file.
    tables, tasks, fit = fresh_dir(spark, "baskets"), [], FPGrowth.fit
    lines = [("pantry", "b", i, "bread milk") for i in range(80)]
    spark.createDataFrame(lines, "dataset string, basket_file string, line_no bigint, line string").coalesce(
        1).write.parquet(f"{tables}/basket_lines.parquet")

    def seen(miner, baskets):
        tasks.append(baskets.rdd.getNumPartitions())
        return fit(miner, baskets)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(FPGrowth, "fit", seen)
    assert job(spark, tables).count() > 0
    assert tasks == [40]


def test_fresh_dirs_are_unique(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert uuid.UUID(fresh_dir(spark, "x").rsplit("-", 1)[1])
