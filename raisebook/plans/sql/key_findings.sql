-- The leading row of four reports.
(SELECT 'peak_quarter' AS finding, filing_quarter AS label, total_filings AS n,
        capital_raised_bn AS capital_bn,
        NULL::DOUBLE AS pct_of_count, NULL::DOUBLE AS pct_of_capital
 FROM fundraising_by_quarter ORDER BY total_filings DESC, filing_quarter LIMIT 1)
UNION ALL
(SELECT 'largest_asset_class', asset_class_group, fund_count, total_capital_bn, NULL, NULL
 FROM capital_by_asset_class ORDER BY total_capital_bn DESC, asset_class_group, fund_type LIMIT 1)
UNION ALL
(SELECT 'dominant_exemption', federal_exemption, NULL, NULL, share_of_filings_pct, NULL
 FROM exemption_breakdown ORDER BY filing_count DESC, federal_exemption LIMIT 1)
UNION ALL
(SELECT 'capital_concentration', fund_size_bucket, NULL, NULL, pct_of_funds, pct_of_capital
 FROM fund_size_distribution ORDER BY total_capital_bn DESC, fund_size_bucket LIMIT 1)
