-- Clean funds and capital per size bucket.
SELECT fund_size_bucket,
       count(*) AS fund_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS total_capital_bn,
       ((20000 * count(*) + all_filings) // (2 * all_filings)) / 100 AS pct_of_funds,
       ((20000 * sum(sought) + all_sought) // (2 * all_sought)) / 100 AS pct_of_capital
FROM market_rows
GROUP BY fund_size_bucket, all_filings, all_sought
ORDER BY total_capital_bn DESC, fund_size_bucket
