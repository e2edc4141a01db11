-- How Clean funds and their capital divide among the size buckets.
WITH buckets AS (
    SELECT fund_size_bucket,
           count(*) AS fund_count,
           sum(total_offering_amount) AS sought,
           sum(count(*)) OVER () AS all_funds,
           sum(sum(total_offering_amount)) OVER () AS market
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY fund_size_bucket
)
SELECT fund_size_bucket,
       fund_count,
       rounded_ratio(sought, 1000000000) AS total_capital_bn,
       rounded_ratio(100 * fund_count, all_funds) AS pct_of_funds,
       rounded_ratio(100 * sought, market) AS pct_of_capital
FROM buckets
ORDER BY total_capital_bn DESC, fund_size_bucket
