-- Each Clean filing's close rate ranked within its year and fund type.
SELECT ingest_seq, filing_year AS vintage_year, fund_type,
       count(*) OVER cohort AS cohort_size,
       rank() OVER (cohort ORDER BY pct_capital_raised DESC) - 1 AS peers_above,
       (1 + 4 * peers_above // cohort_size)::INT AS quartile,
       median(pct_capital_raised::DOUBLE) OVER cohort AS cohort_median
FROM market_rows
WHERE pct_capital_raised IS NOT NULL
WINDOW cohort AS (PARTITION BY filing_year, fund_type)
