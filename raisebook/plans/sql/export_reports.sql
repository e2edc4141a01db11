-- The records and filings in each exported file.
SELECT 'fundraising_by_quarter' AS report, count(*) AS row_count,
       coalesce(sum(total_filings), 0)::BIGINT AS filings_covered
FROM fundraising_by_quarter
UNION ALL
SELECT 'capital_by_asset_class', count(*), coalesce(sum(fund_count), 0)::BIGINT
FROM capital_by_asset_class
UNION ALL
SELECT 'exemption_breakdown', count(*), coalesce(sum(filing_count), 0)::BIGINT
FROM exemption_breakdown
UNION ALL
SELECT 'fund_size_distribution', count(*), coalesce(sum(fund_count), 0)::BIGINT
FROM fund_size_distribution
UNION ALL
SELECT 'investor_concentration', count(*), coalesce(sum(fund_count), 0)::BIGINT
FROM investor_concentration
UNION ALL
SELECT 'yoy_by_asset_class', count(*), coalesce(sum(fund_count), 0)::BIGINT
FROM yoy_by_asset_class
UNION ALL
SELECT 'bi_master_extract', count(*), count(*) FROM bi_master_extract
