import pytest
from pyspark.sql import functions as F

from tally.operators import index as ix
from tally.operators import text as tx
from tally.plans import corpus as cp
from tally.sources import read_corpus, read_stopwords

CASES = [
    ("read_corpus", cp.read_corpus, cp.CORPUS_SQL),
    ("read_stopwords", cp.read_stopwords, cp.STOPWORDS_SQL),
    ("tokenize", cp.tokenize, cp.TOKENS_SQL),
    ("term_counts", cp.term_counts, cp.TERM_COUNTS_SQL),
    ("discover_stopwords", cp.discover_stopwords, cp.DISCOVER_STOPWORDS_SQL),
    ("discover_stopwords_by_share", cp.discover_stopwords_by_share,
     cp.DISCOVER_STOPWORDS_BY_SHARE_SQL),
    ("terms_by_frequency", cp.terms_by_frequency, cp.TERMS_BY_FREQUENCY_SQL),
    ("top_terms", cp.top_terms, cp.TOP_TERMS_SQL),
    ("remove_stopwords", cp.remove_stopwords, cp.INDEXED_TOKENS_SQL),
    ("inverted_index", cp.inverted_index, cp.INVERTED_INDEX_SQL),
    ("term_doc_counts", cp.term_doc_counts, cp.TERM_DOC_COUNTS_SQL),
    ("counted_index", cp.counted_index, cp.COUNTED_INDEX_SQL),
    ("assign_term_ids", cp.assign_term_ids, cp.ASSIGN_TERM_IDS_SQL),
    ("vocabulary_size", cp.vocabulary_size, cp.VOCABULARY_SIZE_SQL),
    ("hapax_count", cp.hapax_count, cp.HAPAX_COUNT_SQL),
    ("single_doc_term_count", cp.single_doc_term_count, cp.SINGLE_DOC_TERM_COUNT_SQL),
    ("document_stats", cp.document_stats, cp.DOCUMENT_STATS_SQL),
    ("numbered_inverted_index", cp.numbered_inverted_index, cp.NUMBERED_INVERTED_INDEX_SQL),
    ("numbered_counted_index", cp.numbered_counted_index, cp.NUMBERED_COUNTED_INDEX_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_plan_matches_sql(spark, sf, same_as_sql, name, plan, sql):
    same_as_sql(plan(spark, sf), sql, sf)


@pytest.mark.parametrize("name,plan,sql", CASES[:10], ids=[c[0] for c in CASES[:10]])
def test_plan_matches_sql_on_odd_rows(spark, data_root, same_as_sql, name, plan, sql):
    odd = f"{data_root}/odd"
    same_as_sql(plan(spark, odd), sql, odd)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_tokenizer_keeps_only_whole_ascii_alnum_pieces(spark):
    corpus = read_corpus(_lines(spark, [
        ("a/x/d1", 1, "﻿Hello world. it's  Fine\tOK 42"),
        ("b/d1", 1, "﻿not first? yes"),
        ("b/d1", 2, "Kelvin café A1b2"),
        ("c/d2", 1, ""),
    ]))
    got = [(r.doc_id, r.line_no, r.pos, r.term) for r in
           tx.tokenize(corpus).orderBy("file_path", "line_no", "pos").collect()]
    assert ("d1", 1, 1, "hello") in got
    assert ("d1", 1, 2, "fine") in got
    # The mark is stripped only on line 1; "﻿not" is then a clean token.
    assert [t for t in got if t[3] == "not"]
    # Non-ASCII letters make a piece non-alphanumeric; it is dropped, not cleaned.
    assert not [t for t in got if t[3] in ("kelvin", "caf", "café")]
    assert ("d1", 2, 3, "a1b2") in got or ("d1", 2, 1, "a1b2") in got


def test_files_sharing_a_base_name_form_one_document(spark):
    corpus = read_corpus(_lines(spark, [("x/doc", 1, "a b"), ("y/doc", 1, "a"), ("y/doc2", 1, "a")]))
    index = ix.inverted_index(tx.tokenize(corpus)).where(F.col("term") == "a").first()
    assert index.doc_ids == ["doc", "doc2"]
    stats = {r.doc_id: r for r in ix.document_stats(corpus, tx.tokenize(corpus)).collect()}
    assert stats["doc"].n_files == 2 and stats["doc"].n_tokens == 3


def test_stopword_lines_parse_exactly_as_written(spark):
    lines = spark.createDataFrame(
        [(1, "the,12"), (2, " And ,x"), (3, "of"), (4, ",5"), (5, "a,+7"), (6, "b,1,2")],
        "line_no bigint, line string")
    got = {r.term: r.term_count for r in read_stopwords(lines).collect()}
    assert got == {"the": 12, " And ": None, "of": None, "a": 7, "b": None}


def test_dense_ids_have_no_gaps_across_partitions(spark):
    terms = spark.range(0, 5000, 1, 13).select(F.format_string("t%05d", "id").alias("term"))
    ids = ix.assign_term_ids(terms.repartition(7))
    rows = ids.orderBy("term_id").collect()
    assert [r.term_id for r in rows] == list(range(1, 5001))
    assert [r.term for r in rows] == sorted(r.term for r in rows)


def test_share_threshold_is_exact_decimal(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 995)], "term string, term_count bigint")
    got = tx.discover_stopwords_by_share(counts, 0.005).collect()
    # 0.005 * 1000 is exactly 5: the term at 5 is kept.
    assert {r.term for r in got} == {"a", "b"} and got[0].min_count == 5
