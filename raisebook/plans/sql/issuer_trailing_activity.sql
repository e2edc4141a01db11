-- Each filing's issuer's filings and capital in the 365 days before it.
SELECT ingest_seq, issuer_id,
       count(*) OVER recent AS prior_filings,
       coalesce(sum(total_offering_amount) OVER recent, 0) AS prior_capital,
       (filing_date - max(filing_date) OVER earlier)::INT AS days_since_previous
FROM publish_serving_table JOIN issuer_ids USING (ingest_seq)
WHERE issuer_id IS NOT NULL
WINDOW recent AS (PARTITION BY issuer_id ORDER BY filing_date
                  RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
       earlier AS (PARTITION BY issuer_id ORDER BY filing_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
