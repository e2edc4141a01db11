-- How often each of the nine standard and four saved rules fires, split by the resulting tier.
WITH own AS (
    UNPIVOT (
        SELECT ingest_seq,
               amount_sold IS NULL AS missing_amount_sold,
               num_investors NOT BETWEEN 0 AND 99999 AS implausible_investors,
               (num_investors > 0 AND amount_sold = 0) IS TRUE AS investors_without_sales,
               coalesce(form_type, 'D') NOT IN ('D', 'D/A') AS unknown_form
        FROM clean_filings
    ) ON COLUMNS(* EXCLUDE ingest_seq) INTO NAME issue_type VALUE fires
),
verdicts AS (
    SELECT *, count(*) FILTER (fires) OVER (PARTITION BY ingest_seq) AS issues
    FROM (SELECT *, false AS is_own FROM rule_verdicts UNION ALL SELECT *, true FROM own)
)
SELECT issue_type, is_own,
       count(*) FILTER (fires) AS records_affected,
       ((20000 * records_affected + count(*)) // (2 * count(*))) / 100 AS rate_pct,
       CASE WHEN rate_pct > 10 THEN 'HIGH' WHEN rate_pct > 3 THEN 'MEDIUM' ELSE 'LOW' END
           AS severity,
       count(*) FILTER (fires AND issues = 1) AS minor_count,
       count(*) FILTER (fires AND issues = 2) AS multiple_count,
       count(*) FILTER (fires AND issues > 2) AS critical_count
FROM verdicts
GROUP BY issue_type, is_own
