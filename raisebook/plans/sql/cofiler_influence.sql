-- PageRank among co-filers after twenty iterations.
WITH RECURSIVE partners AS (
    SELECT *, count(DISTINCT issuer_id) OVER () AS n FROM cofilers WHERE issuer_id <> other
),
scores AS (
    SELECT DISTINCT issuer_id, 1 / n AS influence, 0 AS iteration FROM partners
    UNION ALL
    SELECT other, 0.15 / n + 0.85 * sum(influence / partner_count), iteration + 1
    FROM scores JOIN partners USING (issuer_id)
    WHERE iteration < 20
    GROUP BY other, n, iteration
)
SELECT issuer_id, partner_count, influence
FROM scores JOIN cofilers USING (issuer_id)
WHERE iteration = 20 AND issuer_id = other
