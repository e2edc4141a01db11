-- The named notices filed from 2022 to 2024.
WITH dated AS (
    SELECT * REPLACE (TRY_CAST(filing_date AS DATE) AS filing_date)
    FROM flatten_hits
    WHERE regexp_full_match(filing_date, '\d{4}-\d\d-\d\d')
)
SELECT * RENAME (hit_seq AS ingest_seq),
       year(filing_date)::INT AS filing_year,
       year(filing_date) || 'Q' || quarter(filing_date) AS filing_quarter,
       strftime(filing_date, '%Y-%m') AS filing_month
FROM dated
WHERE issuer_name IS NOT NULL
  AND form_type IN ('D', 'D/A')
  AND year(filing_date) BETWEEN 2022 AND 2024
