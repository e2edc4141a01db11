-- Where the walk over each search's offsets ends.
WITH searches AS (
    SELECT search_id, count(*) AS fetches, count(*) FILTER (hits IS NULL) AS failed_fetches
    FROM judged_pages GROUP BY search_id
),
walk AS (SELECT *, unnest(range(fetches + 1)) * 100 AS page_offset FROM searches),
stops AS (
    SELECT search_id, failed_fetches, page_offset AS stop, hits IS NOT NULL AS is_complete
    FROM walk LEFT JOIN counting_pages USING (search_id, page_offset)
    WHERE coalesce(len(hits), 0) = 0
    QUALIFY page_offset = min(page_offset) OVER (PARTITION BY search_id)
)
SELECT search_id, stop::INT AS resume_offset, is_complete,
       coalesce(sum(len(hits)) FILTER (list_contains(range(0, stop, 100), page_offset)), 0)::BIGINT
           AS hits_before,
       coalesce(sum(len(hits)), 0)::BIGINT - hits_before AS hits_beyond,
       failed_fetches
FROM stops LEFT JOIN counting_pages USING (search_id)
GROUP BY search_id, stop, is_complete, failed_fetches
