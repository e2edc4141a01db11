-- Updates, each once, with the placeholders for a missing value as null.
SELECT DISTINCT update_id, landed_at,
       CASE WHEN COLUMNS(* EXCLUDE (update_id, landed_at)) NOT IN (
           '', 'nan', 'NaN', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', '<NA>', '#N/A'
       ) THEN COLUMNS(* EXCLUDE (update_id, landed_at)) END
FROM filing_updates
