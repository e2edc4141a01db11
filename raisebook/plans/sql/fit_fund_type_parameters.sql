-- The log-normal size of each fund type, and the line of log investors on log size.
WITH points AS (
    SELECT fund_type, ln(total_offering_amount) AS x, ln(num_investors) AS y
    FROM clean_filings
    WHERE NOT is_duplicate AND total_offering_amount > 0 AND num_investors > 0
      AND fund_type IS NOT NULL
)
SELECT fund_type,
       count(*) AS filing_count,
       count(*) / (SELECT count(*) FROM points) AS weight,
       avg(x) AS mu,
       stddev_pop(x) AS sigma,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY fund_type
