-- Target and closed Clean capital per year and fund type.
SELECT filing_year AS vintage_year, fund_type,
       count(*) AS fund_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS total_target_bn,
       ((sum(closed) + 500000000) // 1000000000) / 100 AS total_closed_bn,
       ((20000 * sum(closed) + sum(sought)) // (2 * sum(sought))) / 100 AS overall_close_rate_pct
FROM market_rows
GROUP BY ALL
ORDER BY vintage_year, total_closed_bn DESC NULLS LAST, fund_type
