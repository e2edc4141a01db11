-- The twenty names with the most filings in one quarter under one exemption.
SELECT issuer_name, filing_quarter, federal_exemption,
       count(*) AS filing_count,
       (((sum(total_offering_amount) * 100)::HUGEINT + 500000) // 1000000) / 100 AS total_offered_mn
FROM publish_serving_table
GROUP BY ALL
HAVING filing_count > 1
ORDER BY filing_count DESC, issuer_name NULLS LAST, filing_quarter, federal_exemption NULLS LAST
LIMIT 20
