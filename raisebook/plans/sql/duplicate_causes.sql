-- Each duplicate compared with the first arrival of its group, counted by quarter and cause.
WITH filings AS (FROM clean_filings JOIN issuer_ids USING (ingest_seq))
SELECT d.filing_quarter,
       CASE WHEN d.accession_number = f.accession_number THEN 'repeated_delivery'
            WHEN d.issuer_name_clean IS NULL OR d.issuer_name_clean = '' THEN 'no_name_key'
            WHEN d.issuer_id IS NULL OR f.issuer_id IS NULL THEN 'unknown_issuer'
            WHEN d.issuer_id <> f.issuer_id THEN 'other_issuer'
            WHEN d.form_type = 'D/A' THEN 'amendment'
            ELSE 'further_notice' END AS cause,
       count(*) AS duplicates,
       coalesce(sum(s.total_offering_amount) FILTER (s.quality_tier = 'Minor Issues'), 0)
           AS capital_sought
FROM filings d
JOIN publish_serving_table s USING (ingest_seq)
JOIN flag_duplicates USING (ingest_seq)
JOIN filings f ON f.ingest_seq = first_seq
WHERE d.is_duplicate
GROUP BY ALL
