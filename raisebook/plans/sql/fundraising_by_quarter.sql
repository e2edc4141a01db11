-- The quarterly trend of Clean filings.
SELECT filing_quarter,
       count(*) AS total_filings,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS capital_raised_bn,
       ((sum(sought) // count(sought) + 500000) // 1000000) / 100 AS avg_fund_size_mn,
       ((sum(closed) + 500000000) // 1000000000) / 100 AS capital_closed_bn,
       ((20000 * sum(closed) + sum(sought)) // (2 * sum(sought))) / 100 AS close_rate_pct
FROM market_rows
GROUP BY ALL
ORDER BY filing_quarter
