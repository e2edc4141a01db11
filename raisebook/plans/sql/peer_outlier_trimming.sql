-- Repeated three-sigma trimming of log offerings within each fund type.
WITH RECURSIVE passes AS (
    SELECT ingest_seq, fund_type, ln(total_offering_amount) AS x, 0 AS pass, NULL::VARCHAR AS side
    FROM clean_filings WHERE total_offering_amount > 0
    UNION ALL
    SELECT ingest_seq, fund_type, x, pass + 1,
           CASE WHEN abs(x - avg(x) OVER peers) > 3 * stddev_pop(x) OVER peers + 1e-10
                THEN if(x > avg(x) OVER peers, 'high', 'low') END
    FROM passes
    WHERE side IS NULL AND pass < 20
    WINDOW peers AS (PARTITION BY fund_type)
)
SELECT ingest_seq, fund_type, CASE WHEN side IS NOT NULL THEN pass END AS removed_in_round, side
FROM passes
WHERE side IS NOT NULL OR pass = 20
