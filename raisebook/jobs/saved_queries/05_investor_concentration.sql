-- Clean capital by size of the investor base; counts outside every bucket form a null row.
WITH buckets AS (
    SELECT investor_bucket,
           count(*) AS fund_count,
           count(total_offering_amount) AS priced,
           sum(total_offering_amount) AS sought,
           sum(sum(total_offering_amount)) OVER () AS market
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY investor_bucket
)
SELECT investor_bucket,
       fund_count,
       rounded_ratio(sought, 1000000000) AS capital_raised_bn,
       rounded_ratio(sought, priced * 1000000) AS avg_fund_size_mn,
       rounded_ratio(100 * sought, market) AS pct_of_total_capital
FROM buckets
ORDER BY capital_raised_bn DESC, investor_bucket
