"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from raisebook.llm.corpus import scratch_space
from raisebook.llm.positional_index import PositionalIndex
from raisebook.workspace import staged

WINDOW_WORDS = 10


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` per indexed document.

    A word counts as a hit if it is inside a match of `window_size` consecutive words of a benchmark
    item (`item_id`, `text`), or of the whole item if it is shorter. `item_ids` holds the sorted,
    distinct ids of the matched items. Items with no words match nothing; items with a null id
    count towards hits but are not listed.
    """
    preceding_matches = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(preceding_matches))
    hits = (
        index.search(benchmark, window_size, slop)
        .withColumn("newly_hit", greatest(col("end") - uncovered_start, lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Run `compute_contamination` against a temporary index that is deleted afterwards."""
    with scratch_space(documents.sparkSession, "decontamination") as scratch:
        index = PositionalIndex.build(documents, f"{scratch.path}/index")
        return staged(
            compute_contamination(index, benchmark, window_size, slop), "contamination"
        )
