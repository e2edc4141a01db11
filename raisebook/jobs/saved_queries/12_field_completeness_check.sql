-- Completeness of four key fields, from one scan. An investor count of 0 is missing, and a
-- negative one is neither missing nor complete.
WITH counts AS (
    SELECT count(*) AS total_records,
           count(total_offering_amount) AS offerings,
           count(federal_exemption) AS exemptions,
           count(pct_capital_raised) AS fractions,
           count_if(num_investors <> 0) AS stated_investors,
           count_if(num_investors > 0) AS positive_investors
    FROM form_d
),
fields AS (
    SELECT total_records,
           stack(4,
                 'total_offering_amount', offerings, offerings,
                 'federal_exemption', exemptions, exemptions,
                 'num_investors', stated_investors, positive_investors,
                 'pct_capital_raised', fractions, fractions) AS (field_name, stated, complete)
    FROM counts
)
SELECT field_name,
       total_records,
       total_records - stated AS missing_count,
       rounded_ratio(100 * complete, total_records) AS completeness_pct
FROM fields
ORDER BY completeness_pct, field_name
