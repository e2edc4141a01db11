-- The cumulative share of the largest Clean offerings, and the Gini coefficient.
WITH scoped AS (
    SELECT unnest([asset_class_group, 'All']) AS scope, total_offering_amount AS amount
    FROM market_rows WHERE total_offering_amount > 0
),
ranked AS (
    SELECT scope, amount,
           row_number() OVER (PARTITION BY scope ORDER BY amount DESC) AS place,
           count(*) OVER (PARTITION BY scope) AS n,
           sum(amount) OVER (PARTITION BY scope) AS total
    FROM scoped
),
curve AS (
    SELECT *,
           sum(amount) OVER (PARTITION BY scope ORDER BY place) / total AS capital_share,
           sum((n + 1 - 2 * place) * amount::DECIMAL(38, 2)) OVER (PARTITION BY scope) / total / n
               AS gini
    FROM ranked
),
cuts AS (
    SELECT scope, unnest(range(1, 101))::INT AS top_pct FROM (SELECT DISTINCT scope FROM ranked)
)
SELECT scope, top_pct, place AS fund_count, amount AS smallest_offering, capital_share, gini
FROM cuts JOIN curve USING (scope)
WHERE place = (n * top_pct + 99) // 100
