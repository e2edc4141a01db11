from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from raisebook.workspace import staged
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import create_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = " ".join(random_words(1000, 25))

# Synthetic data: every fourth document among the first 200 is toxic.
TOXIC_DOC_IDS = set(range(0, 200, 4))
TEXTS = {
    n: " ".join(random_words(n, 60, 300) + ["grubby"] * 3 * (n in TOXIC_DOC_IDS))
    for n in range(200)
}
TEXTS |= {
    200: TEXTS[1],
    201: TEXTS[2] + " more",
    202: f"as in {BENCHMARK_TEXT}",
    203: None,
    204: "",
}
TEXTS |= {205: " ".join(random_words(205, 100_000))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in TEXTS.items()]
    documents_df = create_dataframe(
        spark, [*rows, rows[3], (None, "lost", "en", "a", 4)], SCHEMA
    )
    documents_df = documents_df.withColumns({"copies": lit(7), "kept": lit(False)})
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n in range(200)]
    tables = {
        "documents": with_conflicting_columns(documents_df),
        "labels": create_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_dataframe(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, monkeypatch):
    stage_outputs = {}

    def record_stage_output(df, name):
        return stage_outputs.setdefault(name, staged(df, name))

    monkeypatch.setattr(corpus_pipeline, "staged", record_stage_output)
    token_rows = corpus_pipeline.run(spark, folder).collect()
    ids = {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }

    assert ids["toxicity"] == sorted(TEXTS.keys() - TOXIC_DOC_IDS)
    assert ids["near_duplicates"] == [n for n in ids["toxicity"] if n not in (200, 201)]
    assert ids["decontamination"] == [n for n in ids["near_duplicates"] if n != 202]
    # The long document's source is so much larger that the other two hit their upsampling caps.
    assert all(
        ids["mixing"].count(n) == 3 for n in ids["decontamination"] if n % 3 != 1
    )
    assert ids["token_files"] == ids["mixing"]
    assert list(Path(token_rows[0].folder.removeprefix("file:")).glob("*.arrow"))
    input_dtypes = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    assert all(
        stage_outputs[name].dtypes == input_dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert stage_outputs["mixing"].first().copies == 7


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated]
)
def test_filter_evaluates_row_retained_by_id_deduplication(spark, folder, stage):
    # The two texts with id 2 sort in opposite order as strings and as encoded bytes.
    texts = [
        (1, f"я {BENCHMARK_TEXT}"),
        (2, f"я {BENCHMARK_TEXT}"),
        (2, "clean"),
        (3, "other"),
    ]
    output_rows = stage(
        spark, create_dataframe(spark, texts, "doc_id long, text string"), folder
    ).collect()
    assert [row.text for row in output_rows if row.doc_id > 1] == ["other"]


def test_failed_run_resumes_from_last_checkpoint(spark, folder, tmp_path, monkeypatch):
    def make_filter_stage(condition):
        return lambda spark, docs, folder: docs.filter(condition)

    def run_stages(**stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        return corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))

    failing_stage = make_filter_stage("assert_true(doc_id < 0, 'stopped here') IS NULL")
    with pytest.raises(Exception, match="stopped here"):
        run_stages(first=make_filter_stage("doc_id < 3"), second=failing_stage)
    resumed_df = run_stages(first=failing_stage, second=make_filter_stage("doc_id > 0"))
    assert sorted(row.doc_id for row in resumed_df.collect()) == [1, 2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert (
        staged(
            stage(spark, create_dataframe(spark, [], SCHEMA), folder), name
        ).collect()
        == []
    )
