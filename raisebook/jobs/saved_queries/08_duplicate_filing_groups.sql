-- The twenty names, as filed, with the most filings in one quarter under one exemption.
WITH repeats AS (
    SELECT issuer_name,
           filing_quarter,
           federal_exemption,
           count(*) AS filing_count,
           sum(total_offering_amount) AS sought
    FROM form_d
    GROUP BY ALL
)
SELECT * EXCEPT (sought), rounded_ratio(sought, 1000000) AS total_offered_mn
FROM repeats
WHERE filing_count > 1
ORDER BY filing_count DESC, issuer_name NULLS LAST, filing_quarter, federal_exemption NULLS LAST
LIMIT 20
