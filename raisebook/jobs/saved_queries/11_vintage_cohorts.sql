-- Target and closed capital of Clean filings per vintage year and fund type.
WITH cohorts AS (
    SELECT filing_year AS vintage_year,
           fund_type,
           count(*) AS fund_count,
           sum(total_offering_amount) AS sought,
           sum(amount_sold) AS closed
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY ALL
)
SELECT vintage_year,
       fund_type,
       fund_count,
       rounded_ratio(sought, 1000000000) AS total_target_bn,
       rounded_ratio(closed, 1000000000) AS total_closed_bn,
       rounded_ratio(100 * closed, sought) AS overall_close_rate_pct
FROM cohorts
ORDER BY vintage_year, total_closed_bn DESC NULLS LAST, fund_type
