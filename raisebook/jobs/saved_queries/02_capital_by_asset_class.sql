-- Clean capital per asset class and fund type, with its share of the market.
WITH types AS (
    SELECT asset_class_group,
           fund_type,
           count(*) AS fund_count,
           count(total_offering_amount) AS priced,
           sum(total_offering_amount) AS sought
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY asset_class_group, fund_type
)
SELECT asset_class_group,
       fund_type,
       fund_count,
       rounded_ratio(sought, 1000000000) AS total_capital_bn,
       rounded_ratio(sought, priced * 1000000) AS avg_fund_size_mn,
       rounded_ratio(100 * sought, market) AS pct_of_total_capital
FROM (SELECT *, (SELECT sum(sought) FROM types) AS market FROM types)
ORDER BY total_capital_bn DESC, asset_class_group, fund_type
