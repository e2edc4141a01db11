-- The latest version of each filing among raw rows and updates.
SELECT accession_number, ingest_seq, update_id,
       * EXCLUDE (accession_number, ingest_seq, update_id)
FROM (FROM raw_text UNION ALL BY NAME FROM update_text)
WHERE accession_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY accession_number
    ORDER BY landed_at DESC, update_id DESC NULLS LAST, ingest_seq DESC) = 1
