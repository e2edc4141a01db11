-- The size of each saved report's result.
SELECT 1 AS query_no, 'fundraising_by_quarter' AS report, count(*) AS row_count, 6 AS column_count
FROM fundraising_by_quarter
UNION ALL SELECT 2, 'capital_by_asset_class', count(*), 6 FROM capital_by_asset_class
UNION ALL SELECT 3, 'exemption_breakdown', count(*), 5 FROM exemption_breakdown
UNION ALL SELECT 4, 'fund_size_distribution', count(*), 5 FROM fund_size_distribution
UNION ALL SELECT 5, 'investor_concentration', count(*), 5 FROM investor_concentration
UNION ALL SELECT 6, 'yoy_by_asset_class', count(*), 5 FROM yoy_by_asset_class
UNION ALL SELECT 7, 'close_rate_by_asset_class', count(*), 6 FROM close_rate_by_asset_class
UNION ALL SELECT 8, 'duplicate_filing_groups', count(*), 5 FROM duplicate_filing_groups
UNION ALL SELECT 9, 'quality_tier_distribution', count(*), 3 FROM quality_tier_distribution
UNION ALL SELECT 10, 'top_fundraises', count(*), 9 FROM top_fundraises
UNION ALL SELECT 11, 'vintage_cohorts', count(*), 6 FROM vintage_cohorts
UNION ALL SELECT 12, 'field_completeness_check', count(*), 4 FROM field_completeness_check
