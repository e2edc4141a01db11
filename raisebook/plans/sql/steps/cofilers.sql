-- Every two issuers that some hit lists together; each issuer is also listed with itself.
WITH listed AS (
    SELECT hit_seq, lpad(cik, 10, '0') AS issuer_id
    FROM (SELECT hit_seq, unnest(ciks) AS cik FROM scan_search_hits)
    WHERE regexp_full_match(cik, '\d{1,10}')
)
SELECT *, count(*) OVER (PARTITION BY issuer_id) - 1 AS partner_count
FROM (SELECT DISTINCT a.issuer_id, b.issuer_id AS other FROM listed a JOIN listed b USING (hit_seq))
