-- Filings and Clean capital per state, against the accepted codes.
WITH coded AS (
    SELECT *,
           nullif(upper(regexp_replace(
               state_of_incorporation, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
               AS state_code
    FROM publish_serving_table
)
SELECT state_code,
       CASE WHEN state_code IS NULL THEN 'missing' WHEN area IS NULL THEN 'unknown' ELSE 'valid' END
           AS status,
       area,
       count(*) AS filing_count,
       count(*) FILTER (quality_tier = 'Clean') AS clean_count,
       coalesce(sum(total_offering_amount) FILTER (quality_tier = 'Clean'), 0) AS clean_capital
FROM coded LEFT JOIN state_codes USING (state_code)
GROUP BY ALL
