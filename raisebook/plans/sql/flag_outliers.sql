-- Each kept filing's offering against the interpolated 99th percentile.
SELECT ingest_seq,
       total_offering_amount,
       quantile_cont(total_offering_amount, 0.99) OVER () AS threshold,
       coalesce(total_offering_amount > threshold, false) AS is_outlier_offering
FROM standardise_amounts JOIN standardise_dates USING (ingest_seq)
WHERE status = 'kept'
