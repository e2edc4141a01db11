"""Save and load a fitted model's arrays as a small Parquet table on any Spark-supported storage.

Arrays use NumPy's `.npy` format and are never pickled, so loading a model cannot execute code.
"""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from raisebook.errors import MissingInputError
from raisebook.sources.folders import require_complete


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write one row per named array to `path`, which must not already exist."""
    table = pa.table(
        {"name": list(arrays), "npy": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    """Load the arrays saved under `names`, in the order requested."""
    require_complete(spark, path)
    arrays_df = spark.read.schema("name string, npy binary").parquet(path)
    npy_by_name = dict(arrays_df.filter(col("name").isin(*names)).collect())
    if missing := [name for name in names if name not in npy_by_name]:
        raise MissingInputError(f"the model at {path} lacks {', '.join(missing)}")
    return [
        np.load(io.BytesIO(npy_by_name[name]), allow_pickle=False) for name in names
    ]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
