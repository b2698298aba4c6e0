"""The index that is kept current, against counts of made-up corpora."""

from collections import Counter

from tally.plans import corpus as cp
from tally.plans import live_index
from tally.session import fresh_dir

from table_checks import rows_of

LINES = "file_path string, line_no long, line string"


def land(spark, files):
    """Write a corpus made up for the test, with one stop word."""
    tables = fresh_dir(spark, "corpus")
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tables}/corpus_lines.parquet")
    spark.createDataFrame([(1, "the,9")], "line_no long, line string").write.parquet(
        f"{tables}/stopword_lines.parquet")
    return tables


def test_index_follows_new_changed_and_removed_files(spark, monkeypatch):
    monkeypatch.setattr(live_index, "MAX_RUNS", 2)
    a, b, c, d = "/x/a.txt", "/y/a.txt", "/x/c.txt", "/x/d.txt"
    states = [
        ({a: ["the cat sat", ""], b: ["Cat cat"]}, {a, b}),
        ({a: ["the cat sat", ""], b: ["Cat cat"]}, None),                   # nothing new
        ({a: ["the cat sat", ""], b: ["Cat dog"], c: ["one"]}, {b, c}),
        ({a: ["", "the cat sat"], c: ["one"]}, {a}),                        # lines moved, a file gone
        ({a: ["", "the cat sat"], c: ["one"], d: ["two"]}, {a, c, d}),      # all counts are gathered
        ({c: ["?"]}, set()),                                                # no term is left
        ({}, set()),
        ({a: ["the end"]}, {a}),
    ]
    out, run = fresh_dir(spark, "index"), -1
    for files, counted in states:
        got = live_index.index_update_job(spark, land(spark, files), out)
        want = Counter((word.lower(), path.split("/")[-1]) for path, lines in files.items()
                       for line in lines for word in line.split() if word.isalnum() and word != "the")
        assert {(r.term, r.doc_id): r.tf for r in got.collect()} == want
        run += counted is not None
        assert live_index.last_run(spark, out) == run
        if counted is not None:
            written = spark.read.parquet(f"{out}/counts/run={run}").select("file_path").distinct()
            assert {r.file_path for r in written.collect()} == counted


def test_a_stopped_update_is_run_again(spark, tiny):
    out = fresh_dir(spark, "index")
    lines = spark.read.parquet(f"{tiny}/corpus_lines.parquet")
    live_index.update_index(lines.where("line_no % 2 = 0"), out)
    # Stopped after the counts of the next run, before its ledger.
    live_index.file_term_counts(lines.limit(5)).write.parquet(f"{out}/counts/run=1")
    got = live_index.index_update_job(spark, tiny, out)
    assert rows_of(got) == rows_of(cp.term_doc_counts(spark, tiny))
