-- The days from an original notice to the first notice of its chain that is fully sold.
WITH closings AS (
    SELECT if(form_type = 'D', ingest_seq, original_seq) AS chain, min(filing_date) AS closed_on
    FROM notices LEFT JOIN link_amendments USING (ingest_seq)
    WHERE total_offering_amount > 0 AND amount_sold >= total_offering_amount
    GROUP BY ALL
)
SELECT filing_year AS vintage_year, asset_class_group,
       count(*) AS offerings,
       count(*) FILTER (closed_on = filing_date) AS closed_at_once,
       count(*) FILTER (closed_on > filing_date) AS closed_later,
       ((20000 * count(closed_on) + count(*)) // (2 * count(*))) / 100 AS closed_pct,
       median(closed_on - filing_date) AS median_days_to_close,
       median(nullif(closed_on - filing_date, 0)) AS median_days_if_closed_later
FROM notices LEFT JOIN closings ON chain = ingest_seq
WHERE form_type = 'D'
GROUP BY ALL
