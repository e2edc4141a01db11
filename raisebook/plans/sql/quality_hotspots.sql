-- Each rule's rate in every segment of five dimensions.
WITH segments AS (
    FROM clean_filings
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (
        filing_quarter, asset_class_group, federal_exemption, form_type, state_of_incorporation))
),
overall AS (SELECT issue_type, avg(fires::INT) AS usual FROM rule_verdicts GROUP BY issue_type)
SELECT dimension, segment, issue_type,
       count(*) AS records,
       count(*) FILTER (fires) AS records_affected,
       ((20000 * records_affected + records) // (2 * records)) / 100 AS rate_pct,
       CASE WHEN rate_pct > 10 THEN 'HIGH' WHEN rate_pct > 3 THEN 'MEDIUM' ELSE 'LOW' END
           AS severity,
       records_affected / records / any_value(usual) AS lift
FROM segments JOIN rule_verdicts USING (ingest_seq) JOIN overall USING (issue_type)
GROUP BY dimension, segment, issue_type
HAVING records_affected > 0
