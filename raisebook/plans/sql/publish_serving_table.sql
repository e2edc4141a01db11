-- Clean filings with their tier, cut to the serving widths and types.
SELECT ingest_seq,
       left(accession_number, 30) AS accession_number,
       left(cik, 15) AS cik,
       left(issuer_name, 255) AS issuer_name,
       nullif(left(issuer_name_clean, 255), '') AS issuer_name_clean,
       filing_date, filing_year, filing_quarter, filing_month,
       left(form_type, 5) AS form_type,
       left(fund_type, 60) AS fund_type,
       asset_class_group,
       left(federal_exemption, 20) AS federal_exemption,
       left(state_of_incorporation, 10) AS state_of_incorporation,
       TRY_CAST(total_offering_amount::VARCHAR AS DECIMAL(20, 2)) AS total_offering_amount,
       TRY_CAST(amount_sold::VARCHAR AS DECIMAL(20, 2)) AS amount_sold,
       pct_capital_raised::DECIMAL(6, 4) AS pct_capital_raised,
       num_investors, investor_bucket, fund_size_bucket, quality_tier,
       is_duplicate::INT AS is_duplicate,
       is_outlier_offering::INT AS is_outlier_offering
FROM clean_filings JOIN audit_filings USING (ingest_seq)
