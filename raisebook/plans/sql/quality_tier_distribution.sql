-- Filings per quality tier.
SELECT quality_tier,
       count(*) AS record_count,
       ((20000 * record_count + total) // (2 * total)) / 100 AS pct
FROM (SELECT quality_tier, count(*) OVER () AS total FROM audit_filings)
GROUP BY quality_tier, total
ORDER BY record_count DESC, quality_tier
