-- Rows in, dropped, out and flagged.
SELECT count(*) AS rows_in,
       count(*) FILTER (status = 'invalid') AS invalid_dates,
       count(*) FILTER (status = 'future') AS future_dates,
       count(is_duplicate) AS rows_out,
       count(*) FILTER (is_duplicate) AS duplicates,
       count(*) FILTER (is_outlier_offering) AS outliers
FROM standardise_dates LEFT JOIN clean_filings USING (ingest_seq)
