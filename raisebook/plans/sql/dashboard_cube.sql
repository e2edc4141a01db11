-- Clean totals for every subset of four dimensions.
SELECT filing_quarter, asset_class_group, federal_exemption, fund_size_bucket,
       count(*) AS filing_count,
       count(DISTINCT issuer_id) AS issuer_count,
       coalesce(sum(total_offering_amount), 0) AS capital_sought,
       coalesce(sum(amount_sold), 0) AS capital_closed
FROM market_rows
GROUP BY CUBE (filing_quarter, asset_class_group, federal_exemption, fund_size_bucket)
HAVING filing_count > 0
