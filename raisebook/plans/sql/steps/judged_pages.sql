-- Each fetched search page once, with its list of hits if it is good.
SELECT DISTINCT ON (page_id) page_id, search_id, page_offset,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.hits.hits') = 'ARRAY'
                THEN json_extract(body, '$.hits.hits[*]') END
       END AS hits
FROM search_pages
