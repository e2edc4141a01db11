-- Every hit of the counting pages, in paging order.
WITH listed AS (
    SELECT page_id, search_id, page_offset, unnest(hits) AS hit, unnest(range(len(hits))) AS hit_no
    FROM counting_pages
)
SELECT row_number() OVER (ORDER BY search_id, page_offset, hit_no) - 1 AS hit_seq,
       page_id,
       hit_no::INT AS hit_no,
       hit ->> '$._source.adsh' AS adsh,
       hit ->> '$._source.file_date' AS file_date,
       hit ->> '$._source.period_ending' AS period_ending,
       hit ->> '$._source.form' AS form,
       hit ->> '$._source.file_type' AS file_type,
       (hit -> '$._source.display_names')::VARCHAR[] AS display_names,
       (hit -> '$._source.ciks')::VARCHAR[] AS ciks,
       (hit -> '$._source.inc_states')::VARCHAR[] AS inc_states,
       (hit -> '$._source.biz_locations')::VARCHAR[] AS biz_locations,
       (hit -> '$._source.items')::VARCHAR[] AS items
FROM listed
