"""End-to-end pipeline orchestration, from landed input to reports."""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raisebook.errors import StageError
from raisebook.jobs import ingest, stages
from raisebook.jobs.layout import OutputLayout
from raisebook.sources.filing_files import read_csv_folder
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.landing import read_feed

log = logging.getLogger(__name__)

STAGES = ("acquire", "clean", "audit", "publish", "export")


def run_from_pages(
    spark: SparkSession,
    pages_path: str,
    layout: OutputLayout,
    as_of: dt.date,
    *,
    period: tuple[dt.date, dt.date] = ingest.SEARCH_PERIOD,
    table_name: str | None = None,
    start_at: str = STAGES[0],
) -> None:
    """Ingest filings from search pages, add synthetic fund fields and run all downstream stages."""
    require_disjoint_paths(spark, pages_path, layout.root)

    def acquire() -> DataFrame:
        return ingest.acquire(
            spark,
            pages_path,
            layout.raw,
            layout.quarantine,
            period=period,
            with_fund_fields=True,
        )

    _run_stages(spark, acquire, layout, as_of, table_name, start_at)


def run_from_files(
    spark: SparkSession,
    files_path: str,
    layout: OutputLayout,
    as_of: dt.date,
    *,
    loose: bool = False,
    table_name: str | None = None,
    start_at: str = STAGES[0],
) -> None:
    """Load delivered CSV files as a single dataset and run all downstream stages.

    `files_path` is a landing table of files or, if `loose` is set, a directory of plain CSV files.
    """
    require_disjoint_paths(spark, files_path, layout.root)

    def acquire() -> DataFrame:
        if loose:
            files = read_csv_folder(spark, files_path)
        else:
            files = read_feed(spark, files_path, "filing_files")
        return ingest.load_files(files, layout.raw, layout.quarantine)

    _run_stages(spark, acquire, layout, as_of, table_name, start_at)


def _run_stages(
    spark: SparkSession,
    acquire: Callable[[], DataFrame],
    layout: OutputLayout,
    as_of: dt.date,
    table_name: str | None,
    start_at: str,
) -> None:
    """Run the stages in order, stopping at the first failure.

    Each stage overwrites its outputs and rejects partially written input, so a failed run can be
    restarted from the beginning or resumed from the failed stage with `start_at`.
    """
    steps = {
        "acquire": acquire,
        "clean": lambda: stages.clean(spark, layout.raw, layout.clean, as_of),
        "audit": lambda: stages.audit(
            spark, layout.clean, layout.flagged, layout.reports
        ),
        "publish": lambda: stages.publish(
            spark, layout.flagged, layout.serving, table_name=table_name
        ),
        "export": lambda: stages.export(spark, layout.serving, layout.reports),
    }
    for name in STAGES[STAGES.index(start_at) :]:
        log.info("stage %s", name)
        try:
            steps[name]()
        except Exception as error:
            raise StageError(name, error) from error
