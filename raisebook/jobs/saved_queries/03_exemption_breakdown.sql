-- Clean filings and capital per federal exemption, with its share of filings.
WITH exemptions AS (
    SELECT federal_exemption,
           count(*) AS filing_count,
           count(total_offering_amount) AS priced,
           sum(total_offering_amount) AS sought
    FROM form_d
    WHERE quality_tier = 'Clean'
    GROUP BY federal_exemption
)
SELECT federal_exemption,
       filing_count,
       rounded_ratio(sought, 1000000000) AS capital_raised_bn,
       rounded_ratio(sought, priced * 1000000) AS avg_offering_mn,
       rounded_ratio(100 * filing_count, all_filings) AS share_of_filings_pct
FROM (SELECT *, (SELECT sum(filing_count) FROM exemptions) AS all_filings FROM exemptions)
ORDER BY filing_count DESC, federal_exemption
