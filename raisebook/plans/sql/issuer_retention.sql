-- Issuers active in each year, by the year in which they first filed.
WITH filings AS (
    SELECT issuer_id, filing_year, min(filing_year) OVER (PARTITION BY issuer_id) AS first_year
    FROM clean_filings JOIN issuer_ids USING (ingest_seq)
    WHERE issuer_id IS NOT NULL
),
cohorts AS (SELECT first_year, count(DISTINCT issuer_id) AS size FROM filings GROUP BY ALL)
SELECT first_year, filing_year,
       count(DISTINCT issuer_id) AS active_issuers,
       ((20000 * active_issuers + size) // (2 * size)) / 100 AS retained_pct
FROM (SELECT *, unnest(range(first_year, 2026))::INT AS filing_year FROM cohorts)
LEFT JOIN filings USING (first_year, filing_year)
GROUP BY first_year, filing_year, size
