-- The zero-padded issuer id of each raw filing; null where its CIK is unusable.
SELECT ingest_seq,
       CASE WHEN regexp_full_match(cik, '\d{1,10}') THEN lpad(cik, 10, '0') END AS issuer_id
FROM raw_filings
