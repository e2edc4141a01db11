"""Run saved SQL statements against the serving table.

The table is exposed as the `form_d` view. Statements can call
`rounded_ratio(numerator, denominator)`, which returns the exact quotient rounded half up to two
decimals, matching the built-in reports.
"""

import re
from collections.abc import Mapping
from functools import partial, reduce
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from raisebook.errors import StatementError
from raisebook.jobs.concurrency import run_concurrently
from raisebook.schemas import SERVING_TABLE
from raisebook.sources.folders import require_disjoint_paths
from raisebook.sources.serving_table import read_serving
from raisebook.sources.stage_tables import write_stage

_ROUNDED_RATIO_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION rounded_ratio(n DECIMAL(38, 4), d DECIMAL(38, 4))
    RETURNS DOUBLE
    RETURN try_divide(200 * n + d - try_mod(200 * n + d, 2 * d), 200 * d)
"""


def load_statements(sql_dir: Traversable | None = None) -> dict[str, str]:
    """Load a directory's `.sql` files in filename order, defaulting to the standard reports.

    A numeric prefix such as `01_` only controls ordering and is stripped from the statement name.
    """
    sql_dir = sql_dir or resources.files(__package__) / "saved_queries"
    files = sorted(
        (f for f in sql_dir.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        re.sub(r"^\d+_|\.sql$", "", f.name): f.read_text(encoding="utf-8")
        for f in files
    }


def load_rules(rules_dir: Traversable | None = None) -> dict[str, str]:
    """Load data quality rules, one SQL predicate per file, in the same way as `load_statements`."""
    return load_statements(rules_dir or resources.files(__package__) / "saved_rules")


def run_statements(
    spark: SparkSession,
    serving_path: str,
    results_dir: str,
    statements: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each query's result under its name and return the row and column count of each."""
    statements = load_statements() if statements is None else statements
    if not statements:
        raise ValueError("there are no statements to run")
    if invalid_names := [
        name for name in statements if not re.fullmatch(r"[^\W_][\w-]*", name)
    ]:
        raise ValueError(
            f"a statement's name must also do as a folder name: {invalid_names}"
        )

    require_disjoint_paths(spark, serving_path, results_dir)
    read_serving(spark, serving_path).createOrReplaceTempView(SERVING_TABLE)
    spark.sql(_ROUNDED_RATIO_DDL)
    tasks = [
        partial(
            _execute_and_write, spark, name, query, f"{results_dir}/{name}", file_format
        )
        for name, query in statements.items()
    ]
    try:
        results = run_concurrently(spark, tasks)
    finally:
        spark.catalog.dropTempView(SERVING_TABLE)

    summary_dfs = [
        result_df.agg(
            lit(query_no).alias("query_no"),
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(result_df.columns)).alias("column_count"),
        )
        for query_no, (name, result_df) in enumerate(zip(statements, results), start=1)
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def _execute_and_write(
    spark: SparkSession, name: str, text: str, path: str, file_format: str
) -> DataFrame:
    try:
        # DESCRIBE QUERY only accepts queries, so DDL and DML are rejected before they can run.
        spark.sql(f"DESCRIBE QUERY {text}")
        return write_stage(spark.sql(text), path, file_format)
    except Exception as error:
        raise StatementError(name, error) from error
