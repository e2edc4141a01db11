import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from raisebook.errors import RaisebookError
from raisebook.llm.digest_index import DigestIndex
from tests.llm.support import corpus, get_physical_plan
from tests.support import collect_by_key


def admit_texts(index, spark, texts):
    return collect_by_key(
        index.admit(corpus(spark, texts)), "doc_id", "keep_id", "group_size", "kept"
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_largest_id_among_exact_duplicates(spark, tmp_path):
    long_text = "x" * 3_000_000
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, "a "), (4, None), (5, ""), (None, "a")]
    rows += [
        (6, long_text),
        (7, long_text + "y"),
        *[(100 + n, "hot") for n in range(50)],
    ]
    expected = {n: (n, 1, True) for n in (1, 2, 3, 6, 7)} | {
        4: (5, 2, False),
        5: (5, 2, True),
    }
    expected |= {100 + n: (149, 50, n == 49) for n in range(50)}
    index = DigestIndex(spark, str(tmp_path / "it's an index"))
    assert admit_texts(index, spark, rows) == expected
    assert (
        collect_by_key(index.entries(), "keep_id", "digest")[5]
        == hashlib.sha256(b"").digest()
    )


def test_reopened_index_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    admit_texts(
        DigestIndex(spark, str(tmp_path), buckets=4), spark, {1: "old", 2: "gone"}
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(tmp_path), buckets=7)
    assert index.buckets == 4
    batch = {8: "old", 9: "new", 10: "new"}
    for _ in range(2):
        assert admit_texts(index, spark, batch) == {
            8: (1, 1, False),
            9: (10, 2, False),
            10: (10, 2, True),
        }
        assert sorted(row.keep_id for row in index.entries().collect()) == [1, 2, 10]


@pytest.mark.parametrize(("buckets", "files"), [(None, 2), (3, 3)])
def test_compaction_writes_one_file_per_bucket(spark, tmp_path, buckets, files):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 40):
        index.admit(
            corpus(spark, {n: f"text {n}" for n in range(start_id, start_id + 40)})
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    assert len(list(tmp_path.glob("grown/entries/*.parquet"))) == 4
    assert len(list(tmp_path.glob("compact/entries/*.parquet"))) == files
    assert sorted(compacted_index.entries().collect()) == sorted(
        index.entries().collect()
    )
    assert admit_texts(compacted_index, spark, {99: "text 7"}) == {99: (7, 1, False)}
    with pytest.raises(RaisebookError, match="overlaps"):
        index.compacted(str(tmp_path / "grown"))


def test_bucketed_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    assert not re.search(
        "Python|Arrow|RDD", get_physical_plan(index.admit(corpus(spark, {1: "a"})))
    )
    plan = get_physical_plan(
        index.unseen(spark.range(9).select(unhex(F.hex("id")).alias("digest")))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_table(spark, tmp_path):
    assert admit_texts(DigestIndex(spark, str(tmp_path)), spark, {}) == {}
