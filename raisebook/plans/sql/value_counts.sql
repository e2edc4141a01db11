-- Raw rows per fund type and per year of a valid date.
SELECT 'fund_type' AS field, fund_type AS field_value, count(*) AS row_count
FROM raw_text WHERE fund_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'filing_year', strftime(filed, '%Y'), count(*)
FROM raw_days WHERE filed IS NOT NULL GROUP BY ALL
