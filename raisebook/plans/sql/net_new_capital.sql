-- Each notice's amount sold less that of the one before it in its chain, by quarter and class.
WITH stepped AS (
    SELECT n.filing_quarter, n.asset_class_group, s.amount_sold,
           lag(s.amount_sold, 1, 0) OVER (
               PARTITION BY n.issuer_id, n.federal_exemption,
                            if(n.form_type = 'D', ingest_seq, original_seq)
               ORDER BY n.filing_date, n.form_type, ingest_seq) AS sold_before
    FROM notices n
    JOIN publish_serving_table s USING (ingest_seq)
    LEFT JOIN link_amendments USING (ingest_seq)
    WHERE s.amount_sold IS NOT NULL
)
SELECT filing_quarter, asset_class_group,
       count(*) AS notice_count,
       sum(amount_sold) AS reported_sold,
       sum(amount_sold - sold_before) AS net_new_sold
FROM stepped
GROUP BY ALL
