-- How fully each audited field of the clean table is populated.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_filings)
    UNPIVOT INCLUDE NULLS (content FOR field IN (
        issuer_name, filing_date, federal_exemption, fund_type, total_offering_amount, amount_sold,
        num_investors, asset_class_group, period_of_report, cik, form_type, filing_year,
        filing_quarter, pct_capital_raised, fund_size_bucket, investor_bucket))
)
SELECT field,
       count(*) AS total,
       count(*) FILTER (regexp_matches(content, '[^\pZ\t-\r\x85]')) AS populated,
       total - populated AS missing,
       ((20000 * populated + total) // (2 * total)) / 100 AS completeness_pct,
       CASE WHEN field IN (
           'issuer_name', 'filing_date', 'federal_exemption', 'fund_type', 'total_offering_amount',
           'amount_sold', 'num_investors', 'asset_class_group'
       ) THEN 'required' ELSE 'optional' END AS field_type,
       CASE WHEN field_type = 'optional' OR completeness_pct >= 95 THEN 'OK'
            WHEN completeness_pct >= 80 THEN 'WARNING' ELSE 'CRITICAL' END AS status
FROM cells
GROUP BY field
