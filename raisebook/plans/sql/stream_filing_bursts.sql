-- Runs of three or more deliveries from one issuer with no gap above 336 hours.
WITH gaps AS (
    SELECT issuer_id, landed_at, form_type,
           landed_at > lag(landed_at) OVER (PARTITION BY issuer_id ORDER BY landed_at)
                       + INTERVAL 336 HOURS AS opens
    FROM raw_filings JOIN issuer_ids USING (ingest_seq)
    WHERE issuer_id IS NOT NULL
)
SELECT issuer_id,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       count(*) AS row_count,
       count(*) FILTER (form_type = 'D/A') AS amendment_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY issuer_id ORDER BY landed_at) AS burst
      FROM gaps)
GROUP BY issuer_id, burst
HAVING row_count >= 3
