-- Raw filings with the placeholders for a missing value as null.
SELECT ingest_seq, landed_at,
       CASE WHEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) NOT IN (
           '', 'nan', 'NaN', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '<NA>', '#N/A'
       ) THEN COLUMNS(* EXCLUDE (ingest_seq, landed_at)) END
FROM raw_filings
