-- Quarterly totals of the filings that break no rule but, possibly, the outlier rule.
SELECT filing_quarter,
       count(*) AS total_filings,
       coalesce(sum(total_offering_amount), 0) AS capital_sought,
       coalesce(sum(amount_sold), 0) AS capital_closed
FROM publish_serving_table
WHERE ingest_seq NOT IN (
    SELECT ingest_seq FROM rule_verdicts WHERE fires AND issue_type <> 'outlier_offering_amount')
GROUP BY ALL
