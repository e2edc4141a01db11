-- How all published filings divide among the quality tiers.
WITH tiers AS (
    SELECT quality_tier, count(*) AS record_count, sum(count(*)) OVER () AS all_records
    FROM form_d
    GROUP BY quality_tier
)
SELECT quality_tier, record_count, rounded_ratio(100 * record_count, all_records) AS pct_of_total
FROM tiers
ORDER BY record_count DESC, quality_tier
