-- The share of its target that a Clean filing raised, each filing weighing the same.
WITH types AS (
    SELECT asset_class_group,
           fund_type,
           count(pct_capital_raised) AS fund_count,
           100 * sum(pct_capital_raised) AS summed,
           100 * min(pct_capital_raised) AS lowest,
           100 * max(pct_capital_raised) AS highest
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY ALL
)
SELECT asset_class_group,
       fund_type,
       fund_count,
       rounded_ratio(summed, fund_count) AS avg_close_rate_pct,
       double(lowest) AS min_close_rate_pct,
       double(highest) AS max_close_rate_pct
FROM types
WHERE fund_count > 0
ORDER BY avg_close_rate_pct DESC, asset_class_group, fund_type
