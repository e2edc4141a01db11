-- The duplicate groups of the finished table.
SELECT min(ingest_seq) AS first_seq, issuer_name_clean, filing_quarter, c.federal_exemption,
       count(*) - 1 AS duplicate_count,
       max(landed_at) AS last_landed_at
FROM clean_filings c JOIN raw_filings USING (ingest_seq)
GROUP BY ALL
HAVING duplicate_count > 0
