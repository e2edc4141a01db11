-- Parsed amounts, sold capped at the offering, the fraction raised and the size bucket.
WITH parsed AS (
    SELECT ingest_seq,
           CASE WHEN isfinite(total_offering_amount) AND total_offering_amount >= 0
                THEN abs(total_offering_amount) END AS offering,
           CASE WHEN isfinite(amount_sold) AND amount_sold >= 0 THEN abs(amount_sold) END AS stated,
           CASE WHEN stated > offering THEN offering ELSE stated END AS sold
    FROM raw_numbers
)
SELECT ingest_seq,
       offering AS total_offering_amount,
       sold AS amount_sold,
       round_even(sold / nullif(offering, 0) * 10000, 0) / 10000 AS pct_capital_raised,
       CASE WHEN offering IS NULL THEN 'Unknown'
            WHEN offering < 1e6 THEN 'Micro (<$1M)'
            WHEN offering < 1e7 THEN 'Small ($1M-$10M)'
            WHEN offering < 5e7 THEN 'Lower Mid ($10M-$50M)'
            WHEN offering < 2.5e8 THEN 'Mid ($50M-$250M)'
            WHEN offering < 1e9 THEN 'Large ($250M-$1B)'
            ELSE 'Mega (>$1B)' END AS fund_size_bucket
FROM parsed
