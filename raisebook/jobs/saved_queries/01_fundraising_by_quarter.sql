-- The quarterly trend in Clean filings, capital sought and capital closed.
WITH quarters AS (
    SELECT filing_quarter,
           count(*) AS filings,
           count(total_offering_amount) AS priced,
           sum(total_offering_amount) AS sought,
           sum(amount_sold) AS closed
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY ALL
)
SELECT filing_quarter,
       filings AS total_filings,
       rounded_ratio(sought, 1000000000) AS capital_raised_bn,
       rounded_ratio(sought, priced * 1000000) AS avg_fund_size_mn,
       rounded_ratio(closed, 1000000000) AS capital_closed_bn,
       rounded_ratio(100 * closed, sought) AS close_rate_pct
FROM quarters
ORDER BY filing_quarter
