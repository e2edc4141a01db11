-- The latest good fetch of each search and offset.
SELECT * FROM judged_pages
WHERE hits IS NOT NULL
QUALIFY page_id = max(page_id) OVER (PARTITION BY search_id, page_offset)
