-- The twenty-five largest Clean offerings; of equal ones, the earlier arrival comes first.
WITH largest AS (
    SELECT *, total_offering_amount AS sought
    FROM form_d
    WHERE quality_tier = 'Clean'
    ORDER BY sought DESC, ingest_seq
    LIMIT 25
)
SELECT issuer_name,
       fund_type,
       asset_class_group,
       federal_exemption,
       filing_date,
       double(round(sought * 0.000001, 2)) AS offering_mn,
       double(round(amount_sold * 0.000001, 2)) AS raised_mn,
       double(round(100 * pct_capital_raised, 1)) AS close_rate_pct,
       num_investors
FROM largest
ORDER BY sought DESC, ingest_seq
