-- Each issuer's filing count, latest filing and industry.
SELECT issuer_id, count(*) OVER issuer AS filing_count,
       ingest_seq, issuer_name, filing_date, total_offering_amount, amount_sold,
       coalesce(industry, 'Unclassified') AS industry
FROM clean_filings
JOIN issuer_ids USING (ingest_seq)
LEFT JOIN scan_issuer_profiles p ON p.cik = issuer_id
LEFT JOIN industries USING (sic_description)
WHERE issuer_id IS NOT NULL
WINDOW issuer AS (PARTITION BY issuer_id)
QUALIFY row_number() OVER (issuer ORDER BY filing_date DESC, ingest_seq DESC) = 1
