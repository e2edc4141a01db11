-- Issuers connected through filing together, by transitive closure.
WITH RECURSIVE reached AS (
    SELECT issuer_id, issuer_id AS origin FROM cofilers
    UNION
    SELECT other, origin FROM reached JOIN cofilers USING (issuer_id) WHERE origin < other
)
SELECT issuer_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, partner_count
FROM (SELECT issuer_id, min(origin) AS family_id FROM reached GROUP BY ALL)
JOIN cofilers USING (issuer_id)
WHERE issuer_id = other
