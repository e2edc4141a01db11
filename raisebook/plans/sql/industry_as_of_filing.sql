-- Each clean filing's profile version and industry at the start of its filing date.
WITH filings AS (FROM clean_filings JOIN issuer_ids USING (ingest_seq)),
valid AS (
    SELECT ingest_seq, version_no, sic_description
    FROM filings JOIN issuer_profile_history h ON h.cik = issuer_id
    WHERE valid_from <= filing_date AND (valid_to IS NULL OR valid_to > filing_date)
)
SELECT ingest_seq, issuer_id, version_no, coalesce(industry, 'Unclassified') AS industry
FROM filings LEFT JOIN valid USING (ingest_seq) LEFT JOIN industries USING (sic_description)
