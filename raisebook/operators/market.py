"""Market analytics over the Clean-tier rows of the serving table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sequence,
    shiftright,
    struct,
    trunc,
    try_element_at,
    when,
)

from raisebook.functions.dates import quarter_label
from raisebook.functions.numbers import safe_divide, to_money_total
from raisebook.functions.text import issuer_id
from raisebook.operators.cleaning import filter_valid_issuers
from raisebook.operators.duplicates import recency_order
from raisebook.operators.quality import filter_clean_tier
from raisebook.scaling.joins import lookup_join
from raisebook.scaling.ordering import with_ordered_columns
from raisebook.workspace import checkpoint_rows

ALL = "All"
CUBE_DIMENSIONS = (
    "filing_quarter",
    "asset_class_group",
    "federal_exemption",
    "fund_size_bucket",
)

# Approximate number of (issuer, cube row) pairs that each task deduplicates in memory.
CUBE_PAIRS_PER_TASK = 1_000_000


def dashboard_cube(
    serving: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute totals and exact issuer counts for every grouping set of `dimensions`.

    A null dimension means all values. `cube` with a distinct count would shuffle each issuer once
    per grouping set, so pre-aggregated cells are repartitioned by issuer first and exploded within
    each task. The partition count is explicit because Spark would base it on the pre-explode size.
    """
    cells = checkpoint_rows(
        filter_clean_tier(serving)
        .groupBy(*dimensions, issuer_id(col("cik")).cast("long").alias("issuer"))
        .agg(
            count("*").alias("filings"),
            F.sum("total_offering_amount").alias("sought"),
            F.sum("amount_sold").alias("closed"),
        )
    )
    num_grouping_sets = 2 ** len(dimensions)
    num_partitions = cells.count() * num_grouping_sets // CUBE_PAIRS_PER_TASK + 1
    masked_dims = {
        name: when(bit_get("subset", lit(bit)) == 1, col(name))
        for bit, name in enumerate(dimensions)
    }

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        bitmasks = sequence(lit(0), lit(num_grouping_sets - 1))
        return df.withColumn("subset", explode(bitmasks)).withColumns(masked_dims)

    sums = [F.sum(name).alias(name) for name in ("filings", "sought", "closed")]
    amounts = expand_grouping_sets(cells.groupBy(*dimensions).agg(*sums))
    issuer_counts = (
        expand_grouping_sets(
            cells.select(*dimensions, "issuer").repartition(num_partitions, "issuer")
        )
        .groupBy("subset", *dimensions)
        .agg(count_distinct("issuer").alias("issuers"))
    )
    return (
        amounts.unionByName(issuer_counts, allowMissingColumns=True)
        .groupBy("subset", *dimensions)
        .agg(
            F.sum("filings").alias("filing_count"),
            F.sum("issuers").alias("issuer_count"),
            to_money_total(F.sum("sought")).alias("capital_sought"),
            to_money_total(F.sum("closed")).alias("capital_closed"),
        )
        .drop("subset")
    )


def quarterly_growth(serving: DataFrame) -> DataFrame:
    """Compute quarterly capital per asset class, with QoQ and YoY growth and a trailing-year sum.

    Missing quarters are filled with 0.
    """
    # The windows below process at most one row per asset class and calendar quarter.
    totals = (
        filter_clean_tier(serving)
        .groupBy("asset_class_group", trunc("filing_date", "quarter").alias("quarter"))
        .agg(F.sum("total_offering_amount").alias("capital"))
        .groupBy("asset_class_group")
        .agg(
            map_from_entries(collect_list(struct("quarter", "capital"))).alias(
                "by_quarter"
            ),
            F.min("quarter").alias("first"),
            F.max("quarter").alias("last"),
        )
    )
    global_window = Window.partitionBy()
    quarter_range = sequence("first", "last", expr("INTERVAL 3 MONTHS"))
    gap_filled = (
        totals.withColumns(
            {
                "first": F.min("first").over(global_window),
                "last": F.max("last").over(global_window),
            }
        )
        .withColumn("quarter", explode(quarter_range))
        .withColumn(
            "capital", to_money_total(try_element_at("by_quarter", col("quarter")))
        )
    )

    class_window = Window.partitionBy("asset_class_group").orderBy("quarter")

    def growth_pct(lag_quarters: int) -> Column:
        previous = lag("capital", lag_quarters).over(class_window)
        return safe_divide((col("capital") - previous) * 100, previous)

    return gap_filled.select(
        "asset_class_group",
        quarter_label(col("quarter")).alias("filing_quarter"),
        "capital",
        to_money_total(F.sum("capital").over(class_window.rowsBetween(-3, 0))).alias(
            "trailing_capital"
        ),
        growth_pct(1).alias("qoq_pct"),
        growth_pct(4).alias("yoy_pct"),
    )


def capital_pareto_curve(serving: DataFrame) -> DataFrame:
    """Compute each scope's Gini coefficient and capital share of the top 1% to 100% of offerings.

    Offerings are aggregated by distinct amount. Each amount covers a range of ranks, which
    determines the percentage cutoffs it contains and its contribution to the Gini sum, so no
    pairwise comparison is needed.
    """
    amount, funds = col("amount"), col("funds")
    amount_counts = checkpoint_rows(
        filter_clean_tier(serving)
        .select(
            explode(array("asset_class_group", lit(ALL))).alias("scope"),
            col("total_offering_amount").alias("amount"),
        )
        .groupBy("scope", "amount")
        .agg(count("*").alias("funds"))
    ).filter(amount > 0)
    ranked = with_ordered_columns(
        amount_counts.withColumn("largest_first", -amount),
        ["largest_first"],
        within=["scope"],
        sum_before={"funds_above": funds, "capital_above": amount * funds},
    )

    # With 1-based descending ranks: Gini = 1 - sum((2 * rank - 1) * amount) / (n * capital).
    funds_above = col("funds_above")
    all_funds = col("all_funds")
    rank_weighted_sum = F.sum(amount.cast("double") * funds * (funds_above * 2 + funds))
    capital = F.sum(amount * funds)
    gini = 1 - rank_weighted_sum / (capital.cast("double") * F.sum(funds))
    scope_stats = ranked.groupBy("scope").agg(
        F.sum(funds).alias("all_funds"),
        capital.alias("all_capital"),
        when(count("*") > 1, gini).otherwise(0.0).alias("gini"),
    )

    first_pct = expr("funds_above * 100 DIV all_funds + 1")
    last_pct = expr("(funds_above + funds) * 100 DIV all_funds")
    fund_count = ceil(all_funds.cast("decimal(20,0)") * col("top_pct") / 100).cast(
        "long"
    )
    top_capital = col("capital_above") + amount * (fund_count - funds_above)
    return (
        ranked.join(broadcast(scope_stats), "scope")
        .filter(first_pct <= last_pct)
        .withColumn(
            "top_pct", explode(sequence(first_pct.cast("int"), last_pct.cast("int")))
        )
        .select(
            "scope",
            "top_pct",
            fund_count.alias("fund_count"),
            amount.alias("smallest_offering"),
            safe_divide(top_capital, col("all_capital")).alias("capital_share"),
            "gini",
        )
    )


def rank_top_issuers(serving: DataFrame, places: int = 10) -> DataFrame:
    """Return the top issuers by capital sought in each year and asset class, with market share.

    Spark applies the rank limit in each task before the shuffle, so a market's full set of
    issuers is never shuffled to a single partition.
    """
    market_keys = ["filing_year", "asset_class_group"]
    issuer_totals = checkpoint_rows(
        filter_valid_issuers(filter_clean_tier(serving))
        .groupBy(*market_keys, "issuer_id")
        .agg(
            max_by("issuer_name", recency_order()).alias("issuer_name"),
            count("*").alias("filing_count"),
            to_money_total(F.sum("total_offering_amount")).alias("capital"),
        )
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(desc("capital"), "issuer_id")
    top_issuers = issuer_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    market_totals = issuer_totals.groupBy(*market_keys).agg(
        F.sum("capital").alias("market_capital")
    )
    return top_issuers.join(market_totals, market_keys).select(
        *market_keys,
        "place",
        "issuer_id",
        "issuer_name",
        "filing_count",
        "capital",
        safe_divide(col("capital"), col("market_capital")).alias("market_share"),
    )


def vintage_quartiles(serving: DataFrame) -> DataFrame:
    """Rank each filing's close rate within its vintage year and fund type cohort.

    Close rates have four decimal places, so any cohort reduces to a histogram of at most 10,001
    rows. Ranks and medians are computed on the histogram and joined back to the filings.
    """
    cohort_keys = ["vintage_year", "fund_type"]
    filings = checkpoint_rows(
        filter_clean_tier(serving).selectExpr(
            "ingest_seq",
            "filing_year AS vintage_year",
            "fund_type",
            "pct_capital_raised AS rate",
        )
    ).filter("rate IS NOT NULL")

    window = Window.partitionBy(*cohort_keys)
    cohort_size = col("cohort_size")
    peers_above = col("peers_above")
    tie_count = col("tied")

    def rate_at_rank(rank: Column) -> Column:
        return F.min(when(peers_above <= rank, col("rate"))).over(window)

    middle_sum = rate_at_rank(shiftright(cohort_size - 1, 1)) + rate_at_rank(
        shiftright(cohort_size, 1)
    )
    rate_ranks = (
        filings.groupBy(*cohort_keys, "rate")
        .agg(count("*").alias("tied"))
        .withColumn("cohort_size", F.sum(tie_count).over(window))
        .withColumn(
            "peers_above",
            F.sum(tie_count).over(window.orderBy(desc("rate"))) - tie_count,
        )
        .withColumn(
            "quartile", expr("CAST(1 + 4 * peers_above DIV cohort_size AS INT)")
        )
        .withColumn("cohort_median", (middle_sum / 2).cast("double"))
    )
    ranked = lookup_join(
        filings, rate_ranks, [*cohort_keys, "rate"], spread_by="ingest_seq", how="inner"
    )
    return ranked.drop("rate", "tied")
