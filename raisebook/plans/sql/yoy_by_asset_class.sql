-- Clean capital per asset class in 2022, 2023 and 2024.
SELECT filing_year, asset_class_group,
       count(*) AS fund_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS capital_raised_bn,
       ((sum(sought) // count(sought) + 500000) // 1000000) / 100 AS avg_fund_size_mn
FROM market_rows
WHERE filing_year IN (2022, 2023, 2024)
GROUP BY ALL
ORDER BY filing_year, capital_raised_bn DESC, asset_class_group
