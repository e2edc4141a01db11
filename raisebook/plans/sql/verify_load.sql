-- Rows per tier beside the whole serving table's size and date range.
SELECT quality_tier,
       count(*) AS record_count,
       (SELECT count(*) FROM clean_filings) AS total_records,
       (SELECT min(filing_date) FROM clean_filings) AS first_filing_date,
       (SELECT max(filing_date) FROM clean_filings) AS last_filing_date
FROM publish_serving_table
GROUP BY quality_tier
ORDER BY record_count DESC, quality_tier
