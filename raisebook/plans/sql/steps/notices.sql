-- The first delivery of each original or amendment with an id and a known issuer.
FROM clean_filings JOIN issuer_ids USING (ingest_seq)
WHERE accession_number IS NOT NULL AND issuer_id IS NOT NULL AND form_type IN ('D', 'D/A')
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY accession_number)
