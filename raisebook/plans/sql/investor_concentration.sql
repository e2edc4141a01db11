-- Clean capital per investor bucket.
SELECT investor_bucket,
       count(*) AS fund_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS capital_raised_bn,
       ((sum(sought) // count(sought) + 500000) // 1000000) / 100 AS avg_fund_size_mn,
       ((20000 * sum(sought) + all_sought) // (2 * all_sought)) / 100 AS pct_of_total_capital
FROM market_rows
GROUP BY investor_bucket, all_sought
ORDER BY capital_raised_bn DESC, investor_bucket NULLS FIRST
