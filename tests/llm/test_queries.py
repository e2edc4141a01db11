"""Tests for the predefined corpus queries, run against the sample corpora."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from raisebook.llm import queries, statements
from raisebook.llm.corpus import read_table
from tests.support import in_order, collect_sorted_rows

QUERY_SQL_PAIRS = [
    (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
    (queries.exact_duplicates, statements.EXACT_DUPLICATES),
    (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    (queries.archived_pages, statements.ARCHIVED_PAGES),
    (queries.repeated_passages, statements.REPEATED_PASSAGES),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == in_order(expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    counts_df = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_source_mix_is_within_tolerance_of_targets(spark, data_root):
    mix_df = queries.source_mix(spark, str(data_root / "sf0.1"))
    assert mix_df.filter("taken > 3 * size").isEmpty()
    for _, target, sampled_size in (
        mix_df.groupBy("source", "target").agg(F.sum("taken")).collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.25)


def test_tokens_and_shards_cover_every_document(spark, sample_dir):
    doc_count = read_table(spark, sample_dir, "documents").count()
    token_rows = queries.packed_tokens(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.start for row in token_rows] == [0] + [
        row.start + row.n_tokens for row in token_rows[:-1]
    ]
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(
        row.slot * queries.NUM_SHARDS + row.shard for row in assignments
    ) == list(range(doc_count))
    assert len(token_rows) == doc_count
