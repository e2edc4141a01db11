-- Missing counts and completeness of four fields of the serving table.
WITH cells AS (
    SELECT unnest(['total_offering_amount', 'federal_exemption', 'num_investors',
                   'pct_capital_raised']) AS field_name,
           unnest([(total_offering_amount IS NOT NULL)::INT, (federal_exemption IS NOT NULL)::INT,
                   num_investors, (pct_capital_raised IS NOT NULL)::INT]) AS presence
    FROM publish_serving_table
)
SELECT field_name,
       count(*) AS total_records,
       count(*) FILTER (presence = 0) AS missing_count,
       ((20000 * count(*) FILTER (presence > 0) + count(*)) // (2 * count(*))) / 100
           AS completeness_pct
FROM cells
GROUP BY field_name
ORDER BY completeness_pct, field_name
