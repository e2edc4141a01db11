"""Entity resolution for businesses with several issuer ids after renaming or re-registering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from raisebook.functions.text import pad_issuer_id
from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.scaling.components import with_component_totals
from raisebook.scaling.joins import lookup_join
from raisebook.workspace import checkpoint_rows


def resolve_entities(filings: DataFrame) -> DataFrame:
    """Group issuer ids into entities: the connected components formed by shared name keys.

    Each id is linked only to the smallest id with the same name key, avoiding pairwise edges.
    """
    issuer_names = checkpoint_rows(
        filter_valid_issuers(filings)
        .groupBy(col("issuer_id").cast("long").alias("node"), "issuer_name_clean")
        .agg(count("*").alias("filings"))
    )
    named = issuer_names.filter("issuer_name_clean <> ''")
    min_ids = named.groupBy("issuer_name_clean").agg(F.min("node").alias("neighbour"))
    edges = lookup_join(
        named, min_ids, ["issuer_name_clean"], spread_by="node", how="inner"
    )
    issuers = issuer_names.groupBy("node").agg(F.sum("filings").alias("weight"))
    return with_component_totals(issuers, edges).select(
        pad_issuer_id(col("node")).alias("issuer_id"),
        pad_issuer_id(col("smallest_node")).alias("entity_id"),
        col("node_count").alias("entity_issuers"),
        col("total_weight").alias("entity_filings"),
    )
