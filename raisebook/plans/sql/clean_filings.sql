-- The kept filings with every cleaning step applied.
SELECT ingest_seq, accession_number, cik, n.issuer_name, issuer_name_clean, d.filing_date,
       filing_year, filing_quarter, filing_month, period_of_report, form_type,
       state_of_incorporation, biz_location, federal_exemption, fund_type, asset_class_group,
       a.total_offering_amount, a.amount_sold, pct_capital_raised, c.num_investors,
       is_pooled_investment_fund, investor_bucket, fund_size_bucket, is_duplicate,
       is_outlier_offering
FROM raw_text
JOIN normalise_names n USING (ingest_seq)
JOIN standardise_dates d USING (ingest_seq)
JOIN standardise_amounts a USING (ingest_seq)
JOIN classify_filings c USING (ingest_seq)
JOIN flag_duplicates USING (ingest_seq)
JOIN flag_outliers USING (ingest_seq)
