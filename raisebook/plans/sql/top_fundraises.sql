-- The twenty-five largest Clean offerings.
SELECT issuer_name, fund_type, asset_class_group, federal_exemption, filing_date,
       ((sought + 500000) // 1000000) / 100 AS offering_mn,
       ((closed + 500000) // 1000000) / 100 AS raised_mn,
       (((pct_capital_raised * 10000)::INT + 5) // 10) / 10 AS close_rate_pct,
       num_investors
FROM market_rows
ORDER BY sought DESC NULLS LAST, ingest_seq
LIMIT 25
