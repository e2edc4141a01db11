-- The unweighted close rate of Clean filings per asset class and fund type.
SELECT asset_class_group, fund_type,
       count(*) AS fund_count,
       (((sum(pct_capital_raised) * 20000)::HUGEINT + count(*)) // (2 * count(*))) / 100
           AS avg_close_rate_pct,
       (min(pct_capital_raised) * 100)::DOUBLE AS min_close_rate_pct,
       (max(pct_capital_raised) * 100)::DOUBLE AS max_close_rate_pct
FROM market_rows
WHERE pct_capital_raised IS NOT NULL
GROUP BY ALL
ORDER BY avg_close_rate_pct DESC, asset_class_group, fund_type
