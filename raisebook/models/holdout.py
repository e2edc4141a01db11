"""Shared helpers for the supervised models: time-based holdout roles and the result type."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, lit

TRAIN = "train"
TEST = "test"
FILL = "fill"
OPEN = "open"


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for the rows outside its training set.

    `scored` holds the `outputs` columns and the ground truth. `measures` are the evaluation
    metrics, aggregated over the test rows, that compare the model with a simple baseline.
    """

    scored: DataFrame
    outputs: Sequence[str]
    measures: Mapping[str, Column]

    def rows(self) -> DataFrame:
        return self.scored.select(*self.outputs)

    def evaluation(self) -> DataFrame:
        metrics = [value.alias(name) for name, value in self.measures.items()]
        return self.scored.filter(has_role(TEST)).agg(
            count("*").alias("test_rows"), *metrics
        )


def accuracy(actual: Column, predicted: Column) -> Column:
    return avg((actual == predicted).cast("int"))


def has_role(role: str) -> Column:
    return col("role") == role


def categorical_token(name: str, value: Column) -> Column:
    """Encode a categorical feature as one token, such as `state=DE`; null is its own category."""
    return concat_ws("=", lit(name), value.cast("string"))
