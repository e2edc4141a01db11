-- Search pages and issuer documents accepted, or refused and why.
WITH outcomes AS (
    SELECT DISTINCT 'search_pages' AS feed, page_id,
           CASE WHEN hits IS NOT NULL THEN 'accepted'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed_request'
                WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'no_hit_list'
                ELSE 'unreadable_body' END AS outcome
    FROM judged_pages JOIN search_pages USING (page_id)
    UNION ALL
    SELECT 'issuer_profiles', fetch_id,
           CASE WHEN cik IS NOT NULL THEN 'accepted'
                WHEN regexp_full_match(file_name, 'CIK\d{10}\.json') THEN 'unreadable_body'
                ELSE 'malformed_file_name' END
    FROM issuer_profiles LEFT JOIN usable_fetches USING (fetch_id)
)
SELECT feed, outcome,
       count(*) AS items,
       ((20000 * items + total) // (2 * total)) / 100 AS pct_of_feed
FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS total FROM outcomes)
GROUP BY feed, outcome, total
