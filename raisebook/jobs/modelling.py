"""Jobs that persist model predictions and issuer sketches."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from raisebook.models.holdout import Predictions
from raisebook.operators.sketches import build_issuer_sketches
from raisebook.sources import exports
from raisebook.sources.stage_tables import write_stage

log = logging.getLogger(__name__)


def write_predictions(predictions: Predictions, output_dir: str) -> DataFrame:
    """Write predictions with model and baseline test metrics; return the persisted predictions."""
    scored_df = write_stage(predictions.scored, f"{output_dir}/predictions")
    persisted = replace(predictions, scored=scored_df)
    evaluation_df = persisted.evaluation()
    path = f"{output_dir}/evaluation.json"
    exports.write_json_object(evaluation_df, path)
    metrics = exports.read_json(
        scored_df.sparkSession, path, evaluation_df.schema
    ).first()
    log.info("test result: %s", metrics.asDict())
    return persisted.rows()


def write_issuer_sketches(filings_df: DataFrame, path: str) -> DataFrame:
    """Write quarterly issuer sketches, which can be merged to query any range of quarters."""
    return write_stage(build_issuer_sketches(filings_df), path)
