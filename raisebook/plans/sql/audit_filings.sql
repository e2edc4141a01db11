-- The nine rules and the tier of each clean filing.
WITH rules AS (
    SELECT ingest_seq,
           issuer_name IS NULL AS missing_issuer_name,
           total_offering_amount IS NULL AS missing_offering_amount,
           coalesce(total_offering_amount, 0) = 0 AS zero_offering_amount,
           coalesce(amount_sold, 0) > coalesce(total_offering_amount, 0) AS amount_exceeds_offering,
           num_investors = 0 AS zero_investors,
           is_duplicate AS duplicate_filing,
           is_outlier_offering AS outlier_offering_amount,
           regexp_full_match(coalesce(federal_exemption, ''), '[\pZ\t-\r\x85]*')
               AS missing_exemption_type,
           fund_type IS NULL OR fund_type IN ('Other', 'Unclassified') AS unclassified_fund_type
    FROM clean_filings
),
counted AS (
    SELECT *, list_sum([*COLUMNS(* EXCLUDE ingest_seq)]::INT[]) AS issues FROM rules
)
SELECT * EXCLUDE issues,
       issues > 0 AS has_any_issue,
       CASE issues WHEN 0 THEN 'Clean' WHEN 1 THEN 'Minor Issues' WHEN 2 THEN 'Multiple Issues'
            ELSE 'Critical Issues' END AS quality_tier
FROM counted
