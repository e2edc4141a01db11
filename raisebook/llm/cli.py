"""Jobs that prepare a text corpus. Tables are Parquet, and no job overwrites existing output."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from raisebook.errors import RaisebookError
from raisebook.llm import (
    decontamination,
    mixing,
    repeated_spans,
    token_files,
    toxicity,
    warc,
)
from raisebook.llm.corpus import deduplicate_by_key, exclude_doc_ids
from raisebook.llm.digest_index import DigestIndex
from raisebook.llm.language import LanguageModel
from raisebook.llm.near_duplicates import near_duplicates
from raisebook.llm.sharding import assign_shards, write_shards
from raisebook.session import build_session
from raisebook.sources.folders import require_disjoint_paths, require_complete
from raisebook.workspace import staged

log = logging.getLogger("raisebook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        for name in _INPUTS.keys() & vars(args):
            require_disjoint_paths(spark, getattr(args, name), args.output)
        args.run(spark, args)
    except RaisebookError as error:
        log.error("%s", error)
        return 1
    return 0


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read documents deduplicated by id, so the text that is evaluated is the text written."""
    return deduplicate_by_key(spark.read.parquet(args.documents))


def _ingest_delivery(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery to a digest index and write one document per previously unseen text."""
    documents_df = _read_documents(spark, args)
    dedup_results_df = DigestIndex(spark, args.index, args.buckets).admit(documents_df)
    exclude_doc_ids(
        documents_df, staged(dedup_results_df.filter("NOT kept"), "copies")
    ).write.parquet(args.output)


def _compact_index(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a digest index, with one sorted file per bucket."""
    require_complete(spark, f"{args.index}/layout")
    DigestIndex(spark, args.index).compacted(args.output, args.buckets)


def _drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    documents_df = _read_documents(spark, args)
    exclude_doc_ids(
        documents_df, near_duplicates(documents_df).filter("NOT kept")
    ).write.parquet(args.output)


def _remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove spans that repeat earlier text, joining the remaining words with single spaces."""
    documents_df = _read_documents(spark, args)
    deduplicated_df = repeated_spans.remove_repeated_spans(
        documents_df, args.shortest
    ).select("doc_id", "text")
    deduplicated_df.join(documents_df.drop("text"), "doc_id").write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    documents_df = _read_documents(spark, args)
    benchmark_df = spark.read.parquet(args.benchmark)
    contamination_df = decontamination.find_contamination(
        documents_df, benchmark_df, args.window, args.slop
    )
    exclude_doc_ids(
        documents_df, contamination_df.filter("contaminated")
    ).write.parquet(args.output)


def _fit_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Fit a toxicity model on labelled documents and save it."""
    documents_df = spark.read.parquet(args.documents)
    labels_df = spark.read.parquet(args.labels)
    toxicity.ToxicityModel.fit(documents_df, labels_df).save(spark, args.output)


def _drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that a saved model classifies as toxic."""
    documents_df = _read_documents(spark, args)
    scores_df = toxicity.ToxicityModel.load(spark, args.model).score(
        documents_df, args.threshold
    )
    toxic_df = staged(scores_df.filter("predicted = 1"), "toxic")
    exclude_doc_ids(documents_df, toxic_df).write.parquet(args.output)


def _fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Fit a language identification model on documents with a `lang` label and save it."""
    LanguageModel.fit(spark.read.parquet(args.documents)).save(spark, args.output)


def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Write each document's most likely language, as predicted by a saved model."""
    model = LanguageModel.load(spark, args.model)
    model.predict(spark.read.parquet(args.documents)).write.parquet(args.output)


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents so each source's share of words matches its weight."""
    documents_df = spark.read.parquet(args.documents)
    weighting = mixing.weight_by_name(dict(args.weights), args.other_weight)
    sampling_rates = mixing.compute_sampling_rates(
        documents_df, weighting, budget=args.budget
    )
    mixing.resample_documents(documents_df, sampling_rates).write.parquet(args.output)


def _tokenize(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and write the token ids as Arrow files of fixed-length sequences."""
    token_files.write_token_files(
        spark.read.parquet(args.documents),
        args.output,
        args.tokenizer,
        args.end_id,
        by_word=args.by_word,
        sequence_length=args.length,
    )


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Assign documents to shards and write one directory per shard."""
    sharded_df = assign_shards(
        spark.read.parquet(args.documents), args.shards, slack=args.slack
    )
    write_shards(sharded_df, args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC files with deduplicated payloads."""
    warc.write_archives(
        warc.pages_to_chunks(spark.read.parquet(args.pages)), args.output
    )


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


_INPUTS = {
    "benchmark": {"help": "table of item_id and text"},
    "documents": {"help": "table of doc_id and text"},
    "index": {"help": "folder of the digest index"},
    "labels": {"help": "table of doc_id and toxic"},
    "model": {"help": "folder of a fitted model"},
    "pages": {"help": "table of page_id, url and html"},
}

_OPTIONS = _INPUTS | {
    "output": {"help": "a new folder"},
    "--buckets": {"type": int, "help": "buckets of the index that is created"},
    "--budget": _numeric_option(1.0, "size of the mix as a multiple of the corpus"),
    "--by-word": {
        "action": "store_true",
        "help": "faster, for tokenizers that drop white space",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--length": _numeric_option(token_files.SEQUENCE_LENGTH, "ids per sequence"),
    "--other-weight": _numeric_option(1.0, "weight of each source that is not named"),
    "--shards": {"type": int, "required": True},
    "--shortest": _numeric_option(
        repeated_spans.WINDOW_WORDS, "words of the shortest passage to cut"
    ),
    "--slack": _numeric_option(0.0, "share by which a shard may exceed the mean"),
    "--slop": _numeric_option(0, "other words allowed within a quotation"),
    "--threshold": _numeric_option(
        toxicity.THRESHOLD, "score from which a document is toxic"
    ),
    "--tokenizer": {"required": True, "help": "local file of the tokenizers library"},
    "--weights": {
        "nargs": "+",
        "type": _parse_source_weight,
        "default": [],
        "metavar": "SOURCE=W",
    },
    "--window": _numeric_option(
        decontamination.WINDOW_WORDS, "words that make a quotation"
    ),
}

# Maps each command to its handler and argument names.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "admit": (_ingest_delivery, "documents index output --buckets"),
    "compact-index": (_compact_index, "index output --buckets"),
    "drop-near-copies": (_drop_near_duplicates, "documents output"),
    "cut-repeats": (_remove_repeats, "documents output --shortest"),
    "decontaminate": (_decontaminate, "documents benchmark output --window --slop"),
    "fit-toxicity": (_fit_toxicity, "documents labels output"),
    "drop-toxic": (_drop_toxic, "documents model output --threshold"),
    "fit-languages": (_fit_languages, "documents output"),
    "identify-languages": (_identify_languages, "documents model output"),
    "mix": (_mix, "documents output --weights --other-weight --budget"),
    "tokenize": (_tokenize, "documents output --tokenizer --end-id --by-word --length"),
    "shard": (_shard, "documents output --shards --slack"),
    "archive": (_archive, "pages output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="raisebook.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_OPTIONS[arg_name])
    return parser
