-- Exemption codes that filings claim together.
WITH claims AS (
    SELECT adsh, code, count(*) OVER (PARTITION BY code) AS filings
    FROM (SELECT DISTINCT adsh, unnest(items) AS code FROM scan_search_hits)
    WHERE adsh <> '' AND code <> ''
)
SELECT a.code AS code_a, b.code AS code_b,
       count(*) AS filings_both,
       a.filings AS filings_a, b.filings AS filings_b,
       count(*) * (SELECT count(DISTINCT adsh) FROM claims) / (a.filings * b.filings) AS lift
FROM claims a JOIN claims b ON a.adsh = b.adsh AND a.code < b.code
GROUP BY a.code, b.code, a.filings, b.filings
