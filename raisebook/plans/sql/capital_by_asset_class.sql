-- Clean capital per asset class and fund type.
SELECT asset_class_group, fund_type,
       count(*) AS fund_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS total_capital_bn,
       ((sum(sought) // count(sought) + 500000) // 1000000) / 100 AS avg_fund_size_mn,
       ((20000 * sum(sought) + all_sought) // (2 * all_sought)) / 100 AS pct_of_total_capital
FROM market_rows
GROUP BY asset_class_group, fund_type, all_sought
ORDER BY total_capital_bn DESC, asset_class_group, fund_type
