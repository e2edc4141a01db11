"""Run jobs and queries on private offering notices (SEC Form D)."""

import datetime as dt
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date, desc

from raisebook.errors import RaisebookError
from raisebook.functions.text import NULL_TOKENS
from raisebook.jobs import (
    chain,
    incremental,
    ingest,
    query_library,
    release,
    remediation,
    stages,
)
from raisebook.jobs.layout import OutputLayout
from raisebook.operators.reports import COMPARED_YEARS
from raisebook.operators.serving import load_summary
from raisebook.plans import catalog
from raisebook.schemas import SERVING_TABLE
from raisebook.session import build_session
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.issuer_profiles import read_profile_folder
from raisebook.sources.landing import read_feed
from raisebook.sources.serving_table import DatabaseTable
from raisebook.sources.stage_tables import FORMATS, write_stage

log = logging.getLogger("raisebook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run is None:
        for name, plan in catalog.discover_plans().items():
            print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except RaisebookError as error:
        log.error("%s", error)
        return 1
    return 0


def _acquire(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed search pages into the raw filings table."""
    ingest.acquire(
        spark,
        args.pages,
        args.raw,
        args.quarantine,
        period=tuple(args.period),
        with_fund_fields=args.with_fund_fields,
        file_format=args.format,
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic raw filings table of any size, with injected defects."""
    ids = spark.range(args.rows).toDF("ingest_seq")
    ingest.generate_synthetic_filings(
        ids, args.raw, seed=args.seed, file_format=args.format
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Standardise raw filings, flag duplicates and outliers, and write the clean table."""
    formats = {"input_format": args.input_format, "file_format": args.format}
    parse_options = {"date_format": args.date_format, "null_tokens": args.null_tokens}
    stages.clean(spark, args.raw, args.clean, _as_of(args), **parse_options, **formats)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Apply the data quality rules and write the flagged table and the four audit outputs."""
    formats = {"input_format": args.input_format, "file_format": args.format}
    custom_rules = query_library.load_rules(args.rules) if args.rules else None
    stages.audit(
        spark, args.clean, args.flagged, args.reports, own_rules=custom_rules, **formats
    )
    _show(stages.read_scorecard(spark, args.reports))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the serving table from the flagged table and verify the load."""
    serving_df = stages.publish(
        spark,
        args.flagged,
        args.serving,
        table_name=args.table,
        database=DatabaseTable(args.jdbc_url, args.table) if args.jdbc_url else None,
        input_format=args.input_format,
    )
    _show(load_summary(serving_df))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the standard reports, the key findings and the dashboard extract as CSV."""
    _show(stages.export(spark, args.serving, args.reports, _get_comparison_years(args)))
    _show(stages.read_key_findings(spark, args.reports))


def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish all reports under stable names for a dashboard and list the metrics that changed."""
    _show(
        release.release(
            spark, args.raw, args.folder, _as_of(args), _get_comparison_years(args)
        )
    )


def _remediate(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired copy of the raw filings, with a change log and before/after scorecards."""
    result = remediation.remediate(
        spark, args.raw, args.output, _as_of(args), args.null_tokens
    )
    _show(result.groupBy("tier_before", "tier_after").count().orderBy(desc("count")))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run saved SQL statements against the serving table and write each result."""
    statements = query_library.load_statements(args.statements)
    _show(
        query_library.run_statements(
            spark, args.serving, args.results, statements, args.format
        )
    )


def _run_pages(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from search pages to reports."""
    layout = OutputLayout(args.output)
    chain.run_from_pages(
        spark,
        args.pages,
        layout,
        _as_of(args),
        period=tuple(args.period),
        table_name=args.table,
        start_at=args.start_at,
    )
    _show(stages.read_key_findings(spark, layout.reports))


def _run_files(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from delivered CSV files to reports."""
    layout = OutputLayout(args.output)
    chain.run_from_files(
        spark,
        args.files,
        layout,
        _as_of(args),
        loose=args.loose,
        table_name=args.table,
        start_at=args.start_at,
    )
    _show(stages.read_scorecard(spark, layout.reports))


def _merge_filings(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the current filings table and update the monthly totals."""
    feed = "filing_updates" if args.updates else "raw_filings"
    incremental.merge_filings(read_feed(spark, args.delivery, feed), args.store)
    incremental.update_monthly_totals(spark, args.store, _as_of(args))


def _merge_profiles(spark: SparkSession, args: Namespace) -> None:
    """Merge fetched issuer documents into the profile history."""
    if args.loose:
        fetches = read_profile_folder(spark, args.fetches)
    else:
        fetches = read_feed(spark, args.fetches, "issuer_profiles")
    incremental.merge_profile_fetches(fetches, args.store)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query (see `list`) against a landing folder."""
    plan = catalog.discover_plans().get(args.name)
    if plan is None:
        raise RaisebookError(f"there is no query {args.name}; `list` names them all")
    option_names = ("as_of", "output_dir", "interval", "years", "ignore_case")
    plan_kwargs = {
        name: getattr(args, name) for name in option_names if getattr(args, name)
    }
    plan_params = inspect.signature(plan).parameters.keys()
    if unsupported := sorted(plan_kwargs.keys() - plan_params):
        raise RaisebookError(f"{args.name} has no use for {', '.join(unsupported)}")
    if args.interval and "as_of" in plan_params:
        # With a fixed date, a long-running stream would soon treat every filing as future-dated.
        plan_kwargs.setdefault("as_of", current_date())
    for output_path in filter(None, (args.save, args.output_dir)):
        require_disjoint_paths(spark, args.landing, output_path)
    result = plan(spark, args.landing, **plan_kwargs)
    _show(write_stage(result, args.save, args.format) if args.save else result)


def _as_of(args: Namespace) -> dt.date:
    return args.as_of or dt.date.today()


def _get_comparison_years(args: Namespace) -> tuple[int, int]:
    return tuple(args.years or COMPARED_YEARS)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


_OPTIONS = {
    "--as-of": {
        "type": dt.date.fromisoformat,
        "help": "drop filings dated after this day",
    },
    "--date-format": {"help": "pattern of the filing dates, if not yyyy-MM-dd"},
    "--format": {"choices": FORMATS, "default": "parquet", "help": "format to write"},
    "--ignore-case": {
        "action": "store_true",
        "help": "group names whatever their case or accents",
    },
    "--input-format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format to read",
    },
    "--interval": {
        "help": "keep a stream running, with a batch every so often: '1 minute'"
    },
    "--jdbc-url": {"help": "also load the table into this database"},
    "--loose": {
        "action": "store_true",
        "help": "read a folder of plain files, not a landed table",
    },
    "--null-tokens": {
        "nargs": "+",
        "default": NULL_TOKENS,
        "help": "all texts that mean missing",
    },
    "--output-dir": {
        "help": "where the query keeps its tables; a stream resumes from there"
    },
    "--period": {
        "nargs": 2,
        "type": dt.date.fromisoformat,
        "default": ingest.SEARCH_PERIOD,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
        "help": "filing dates to acquire",
    },
    "--rows": {"type": int, "default": 8_500, "help": "number of filings"},
    "--rules": {
        "type": Path,
        "help": "local folder of .sql conditions to apply as further rules",
    },
    "--save": {"help": "store the whole result at this path"},
    "--seed": {
        "type": int,
        "default": 2024,
        "help": "the same seed gives the same table",
    },
    "--start-at": {
        "choices": chain.STAGES,
        "default": chain.STAGES[0],
        "help": "resume from here",
    },
    "--statements": {"type": Path, "help": "local folder of .sql files to run instead"},
    "--table": {
        "default": SERVING_TABLE,
        "help": "name of the serving table in the catalog",
    },
    "--updates": {
        "action": "store_true",
        "help": "the delivery holds refetched filings",
    },
    "--with-fund-fields": {"action": "store_true", "help": "add stand-in fund figures"},
    "--years": {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "help": "years to compare",
    },
}

# Maps each subcommand to its handler and space-separated argument names.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "acquire": (_acquire, "pages raw quarantine --period --with-fund-fields --format"),
    "generate": (_generate, "raw --rows --seed --format"),
    "clean": (
        _clean,
        "raw clean --as-of --date-format --null-tokens --input-format --format",
    ),
    "audit": (_audit, "clean flagged reports --rules --input-format --format"),
    "publish": (_publish, "flagged serving --table --jdbc-url --input-format"),
    "export": (_export, "serving reports --years"),
    "release": (_release, "raw folder --as-of --years"),
    "remediate": (_remediate, "raw output --as-of --null-tokens"),
    "sql": (_sql, "serving results --statements --format"),
    "run-pages": (_run_pages, "pages output --as-of --period --table --start-at"),
    "run-files": (_run_files, "files output --loose --as-of --table --start-at"),
    "merge-filings": (_merge_filings, "delivery store --updates --as-of"),
    "merge-profiles": (_merge_profiles, "fetches store --loose"),
    "query": (
        _query,
        "name landing --as-of --output-dir --interval --years --ignore-case --save --format",
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="raisebook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name and describe every query.").set_defaults(
        run=None
    )
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser
