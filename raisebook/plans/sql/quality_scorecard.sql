-- The weighted quality score, worked out in hundredths of a percent.
WITH parts AS (
    SELECT count(*) AS n,
           (SELECT sum(round(completeness_pct * 100)::BIGINT)
            FROM quality_completeness WHERE field_type = 'required') AS eight_fields,
           (20000 * count(*) FILTER (quality_tier = 'Clean') + n) // (2 * n) AS faultless,
           (20000 * count(*) FILTER (NOT duplicate_filing) + n) // (2 * n) AS single
    FROM audit_filings
)
SELECT n AS total_records,
       ((eight_fields + 4) // 8) / 100 AS required_field_completeness_pct,
       faultless / 100 AS clean_record_rate_pct,
       single / 100 AS duplicate_free_rate_pct,
       ((50 * eight_fields + 280 * faultless + 120 * single + 400) // 800) / 100
           AS overall_quality_score,
       CASE WHEN overall_quality_score >= 90 THEN 'A' WHEN overall_quality_score >= 75 THEN 'B'
            WHEN overall_quality_score >= 60 THEN 'C' WHEN n > 0 THEN 'D' END AS quality_grade
FROM parts
