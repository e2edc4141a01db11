-- Clean filings and capital per exemption.
SELECT federal_exemption,
       count(*) AS filing_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS capital_raised_bn,
       ((sum(sought) // count(sought) + 500000) // 1000000) / 100 AS avg_offering_mn,
       ((20000 * count(*) + all_filings) // (2 * all_filings)) / 100 AS share_of_filings_pct
FROM market_rows
GROUP BY federal_exemption, all_filings
ORDER BY filing_count DESC, federal_exemption
