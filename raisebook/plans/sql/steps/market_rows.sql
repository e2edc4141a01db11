-- The Clean serving rows, with amounts in whole cents. On whole numbers, n / d rounded half up
-- to two decimals is ((200 * n + d) // (2 * d)) / 100.
SELECT *,
       (total_offering_amount::DECIMAL(30, 2) * 100)::HUGEINT AS sought,
       (amount_sold::DECIMAL(30, 2) * 100)::HUGEINT AS closed,
       sum(sought) OVER () AS all_sought,
       count(*) OVER () AS all_filings
FROM publish_serving_table JOIN issuer_ids USING (ingest_seq)
WHERE quality_tier = 'Clean'
