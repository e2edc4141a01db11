-- The years 2022 to 2024 side by side, per asset class.
WITH years AS (
    SELECT filing_year,
           asset_class_group,
           count(*) AS fund_count,
           count(total_offering_amount) AS priced,
           sum(total_offering_amount) AS sought
    FROM form_d
    WHERE quality_tier = 'Clean' AND filing_year BETWEEN 2022 AND 2024
    GROUP BY ALL
)
SELECT filing_year,
       asset_class_group,
       fund_count,
       rounded_ratio(sought, 1000000000) AS capital_raised_bn,
       rounded_ratio(sought, priced * 1000000) AS avg_fund_size_mn
FROM years
ORDER BY filing_year, capital_raised_bn DESC, asset_class_group
