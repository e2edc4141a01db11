-- Each raw filing's date; null unless it is a real day written as yyyy-MM-dd.
SELECT ingest_seq,
       CASE WHEN regexp_full_match(filing_date, '\d{4}-\d\d-\d\d') AND filing_date >= '0001'
            THEN TRY_CAST(filing_date AS DATE) END AS filed
FROM raw_filings
