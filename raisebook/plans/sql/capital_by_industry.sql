-- Clean capital per year and industry.
SELECT filing_year, industry,
       count(*) AS fund_count,
       count(DISTINCT issuer_id) AS issuer_count,
       ((sum(sought) + 500000000) // 1000000000) / 100 AS capital_raised_bn,
       ((20000 * sum(sought) + yearly) // (2 * yearly)) / 100 AS pct_of_year_capital
FROM (SELECT *, sum(sought) OVER (PARTITION BY filing_year) AS yearly FROM market_rows)
JOIN classify_industry USING (ingest_seq)
GROUP BY filing_year, industry, yearly
