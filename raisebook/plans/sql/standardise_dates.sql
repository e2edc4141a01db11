-- The status of each filing date as of the end of 2025, and the labels of the kept ones.
SELECT ingest_seq,
       CASE WHEN filed IS NULL THEN 'invalid'
            WHEN filed > DATE '2025-12-31' THEN 'future'
            ELSE 'kept' END AS status,
       CASE WHEN status = 'kept' THEN filed END AS filing_date,
       year(filing_date)::INT AS filing_year,
       strftime(filing_date, '%Y') || 'Q' || quarter(filing_date) AS filing_quarter,
       strftime(filing_date, '%Y-%m') AS filing_month
FROM raw_days
