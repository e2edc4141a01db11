-- Monthly totals per asset class, recomputed in full from the current filings.
WITH parsed AS (
    SELECT filing_date[:7] AS filing_month, fund_type,
           TRY_CAST(regexp_extract(
               COLUMNS(['total_offering_amount', 'amount_sold']),
               '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
    FROM upsert_filings
    WHERE regexp_full_match(filing_date, '\d{4}-\d\d-\d\d')
      AND TRY_CAST(filing_date AS DATE) BETWEEN DATE '0001-01-01' AND DATE '2025-12-31'
),
amounts AS (
    SELECT *,
           CASE WHEN isfinite(total_offering_amount) AND total_offering_amount >= 0
                THEN total_offering_amount END AS offering,
           CASE WHEN isfinite(amount_sold) AND amount_sold >= 0
                THEN least(amount_sold, offering) END AS sold
    FROM parsed
)
SELECT filing_month,
       CASE WHEN fund_type IN ('Venture Capital', 'Private Equity', 'Private Equity Buyout',
                               'Private Equity Growth', 'Fund of Funds') THEN 'Private Equity & VC'
            WHEN fund_type = 'Hedge Fund' THEN 'Hedge Funds'
            WHEN fund_type IN ('Real Estate Fund', 'Infrastructure', 'Natural Resources')
                THEN 'Real Assets'
            WHEN fund_type = 'Private Debt' THEN 'Private Debt'
            ELSE 'Other' END AS asset_class_group,
       count(*) AS filing_count,
       coalesce(sum(TRY_CAST(offering::VARCHAR AS DECIMAL(20, 2))), 0) AS capital_sought,
       coalesce(sum(TRY_CAST(sold::VARCHAR AS DECIMAL(20, 2))), 0) AS capital_closed
FROM amounts
GROUP BY ALL
