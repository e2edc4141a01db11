-- Investor counts, their buckets, and asset classes.
WITH counted AS (
    SELECT ingest_seq, coalesce(TRY_CAST(trunc(num_investors) AS INT), 0) AS n FROM raw_numbers
)
SELECT ingest_seq,
       n AS num_investors,
       CASE WHEN n BETWEEN 1 AND 10 THEN 'Small (1-10)'
            WHEN n BETWEEN 11 AND 50 THEN 'Mid (11-50)'
            WHEN n BETWEEN 51 AND 200 THEN 'Large (51-200)'
            WHEN n BETWEEN 201 AND 500 THEN 'Institutional (201-500)'
            WHEN n BETWEEN 501 AND 99999 THEN 'Mass (500+)' END AS investor_bucket,
       CASE WHEN fund_type IN ('Venture Capital', 'Private Equity', 'Private Equity Buyout',
                               'Private Equity Growth', 'Fund of Funds') THEN 'Private Equity & VC'
            WHEN fund_type = 'Hedge Fund' THEN 'Hedge Funds'
            WHEN fund_type IN ('Real Estate Fund', 'Infrastructure', 'Natural Resources')
                THEN 'Real Assets'
            WHEN fund_type = 'Private Debt' THEN 'Private Debt'
            ELSE 'Other' END AS asset_class_group
FROM counted JOIN raw_filings USING (ingest_seq)
