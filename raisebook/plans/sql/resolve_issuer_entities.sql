-- Issuer ids connected through shared name keys, by transitive closure.
WITH RECURSIVE sightings AS (
    SELECT issuer_id, issuer_name_clean, count(*) AS filings
    FROM issuer_ids JOIN normalise_names USING (ingest_seq)
    WHERE issuer_id IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.issuer_id, b.issuer_id AS other
    FROM sightings a JOIN sightings b USING (issuer_name_clean)
    WHERE issuer_name_clean <> ''
),
reached AS (
    SELECT issuer_id, issuer_id AS origin FROM sightings
    UNION
    SELECT other, origin FROM reached JOIN links USING (issuer_id) WHERE origin < other
)
SELECT issuer_id, entity_id,
       count(*) OVER entity AS entity_issuers,
       (sum(filings) OVER entity)::BIGINT AS entity_filings
FROM (SELECT issuer_id, min(origin) AS entity_id FROM reached GROUP BY ALL)
JOIN (SELECT issuer_id, sum(filings) AS filings FROM sightings GROUP BY ALL) USING (issuer_id)
WINDOW entity AS (PARTITION BY entity_id)
