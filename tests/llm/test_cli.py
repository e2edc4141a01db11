import os

import pytest

from raisebook.llm import cli, warc
from raisebook.llm.queries import TOKENIZER_FILE
from raisebook.llm.token_files import read_token_files
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import collect_by_key, create_dataframe, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string"
SAMPLE_TEXT = " ".join(random_words(1, 60))

# Synthetic documents: an original, an exact duplicate, a near duplicate and two unrelated rows.
DOCUMENTS = [
    (1, SAMPLE_TEXT, "xx", "web"),
    (2, SAMPLE_TEXT, "xx", "web"),
    (3, f"{SAMPLE_TEXT} more", "xx", "web"),
    (4, "кошка и собака", "ru", "books"),
    (5, None, None, "web"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `@name` to a path under `tmp_path`."""
    tables = {
        "documents": with_conflicting_columns(
            create_dataframe(spark, DOCUMENTS, SCHEMA)
        ),
        "benchmark": create_dataframe(
            spark, [(1, "кошка собака")], "item_id long, text string"
        ),
        "labels": create_dataframe(
            spark, [(1, 1), (2, 1), (4, 0), (5, 0)], "doc_id long, toxic int"
        ),
        "pages": create_dataframe(
            spark, [(1, "u", "hi")], "page_id long, url string, html string"
        ),
    }

    def run_command(command):
        for name, df in tables.items():
            if f"@{name}" in command:
                df.coalesce(1).write.mode("ignore").parquet(str(tmp_path / name))
        return cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    return run_command


@pytest.mark.parametrize(
    ("lines", "kept"),
    [
        (
            ["admit @documents @index @out", "compact-index @index @compact"],
            [2, 3, 4, 5],
        ),
        (["drop-near-copies @documents @out"], [1, 4, 5]),
        (["decontaminate @documents @benchmark @out --slop 1"], [1, 2, 3, 5]),
        (
            [
                "fit-toxicity @documents @labels @model",
                "drop-toxic @documents @model @out",
            ],
            [4, 5],
        ),
        (["mix @documents @out --weights web=0"], [4, 4, 4]),
        (["shard @documents @out --shards 2"], [1, 2, 3, 4, 5]),
    ],
)
def test_jobs_write_expected_documents_with_input_columns(
    spark, run, tmp_path, lines, kept
):
    assert not any(map(run, lines))
    output_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((row.doc_id, row.text, row["a.b"]) for row in output_rows) == [
        (doc_id, DOCUMENTS[doc_id - 1][1], "mine") for doc_id in kept
    ]


def test_cut_repeats_removes_spans_and_preserves_other_columns(spark, run, tmp_path):
    assert run("cut-repeats @documents @out") == 0
    actual = collect_by_key(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "text", "lang"
    )
    assert [actual[n] for n in (1, 2, 3, 5)] == [
        (SAMPLE_TEXT, "xx"),
        ("", "xx"),
        ("more", "xx"),
        ("", None),
    ]


def test_saved_model_is_only_accepted_by_matching_job(spark, run, tmp_path):
    assert run("fit-languages @documents @model") == 0
    assert run("identify-languages @documents @model @out") == 0
    languages = collect_by_key(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "lang_pred"
    )
    assert languages == {1: "xx", 2: "xx", 3: "xx", 4: "ru", 5: "und"}
    assert run("drop-toxic @documents @model @other") == 1


def test_writes_token_files_and_archives(spark, run, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    assert (
        run(
            f"tokenize @documents @ids --tokenizer {tokenizer_path} --end-id 1 --length 16"
        )
        == 0
    )
    assert read_token_files(spark, str(tmp_path / "ids")).count() == len(DOCUMENTS)
    assert run("archive @pages @archives") == 0
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path / "archives")), "data"
    ) == [(b"hi",)]


def test_rejects_invalid_paths_before_writing(run, tmp_path):
    assert run("mix @corpus @corpus/out") == 1
    assert run("compact-index @absent @out") == 1
    assert not list(tmp_path.iterdir())
