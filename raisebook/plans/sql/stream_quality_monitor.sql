-- Rejected, late and faulty rows in every period of seven landing days.
WITH faulty AS (
    SELECT ingest_seq FROM rule_verdicts
    WHERE fires AND issue_type NOT IN ('duplicate_filing', 'outlier_offering_amount')
),
counts AS (
    SELECT window_start,
           count(*) AS landed_rows,
           count(*) FILTER (status <> 'kept') AS rejected_rows,
           count(*) FILTER (landed_at::DATE - filing_date > 7) AS late_rows,
           count(*) FILTER (ingest_seq IN (FROM faulty)) AS issue_rows,
           nullif(landed_rows - rejected_rows, 0) AS kept
    FROM (SELECT ingest_seq, landed_at, landed_at::DATE - unnest(range(7))::INT AS window_start
          FROM raw_filings)
    JOIN standardise_dates USING (ingest_seq)
    GROUP BY window_start
)
SELECT * EXCLUDE kept,
       ((20000 * issue_rows + kept) // (2 * kept)) / 100 AS issue_rate_pct,
       CASE WHEN issue_rate_pct > 10 THEN 'HIGH' WHEN issue_rate_pct > 3 THEN 'MEDIUM'
            WHEN kept > 0 THEN 'LOW' END AS severity
FROM counts
