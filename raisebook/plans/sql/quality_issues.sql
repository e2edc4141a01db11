-- How often each rule fires.
SELECT issue_type,
       count(*) FILTER (fires) AS records_affected,
       ((20000 * records_affected + count(*)) // (2 * count(*))) / 100 AS rate_pct,
       CASE WHEN rate_pct > 10 THEN 'HIGH' WHEN rate_pct > 3 THEN 'MEDIUM' ELSE 'LOW' END
           AS severity
FROM rule_verdicts
GROUP BY issue_type
ORDER BY records_affected DESC, issue_type
