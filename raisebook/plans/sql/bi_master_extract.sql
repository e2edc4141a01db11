-- The dashboard feed.
SELECT issuer_name, filing_date, filing_year, filing_quarter, filing_month, fund_type,
       asset_class_group, federal_exemption, state_of_incorporation, total_offering_amount,
       amount_sold, pct_capital_raised, num_investors, investor_bucket, fund_size_bucket,
       quality_tier, is_duplicate, is_outlier_offering
FROM publish_serving_table
ORDER BY filing_date DESC, ingest_seq
