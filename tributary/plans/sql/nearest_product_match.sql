WITH entries AS (
    SELECT product_id, try_cast(trim(propensity_to_buy, E' \t\n\r') AS INTEGER) AS p FROM product_rows
), vals AS (
    SELECT p, min(product_id) AS product_id FROM entries WHERE p IS NOT NULL GROUP BY p
), ks AS (
    SELECT unnest(range((SELECT min(p) FROM vals), (SELECT max(p) FROM vals) + 1)) AS k
), below AS (
    SELECT ks.k, v.p FROM ks ASOF LEFT JOIN vals v ON ks.k >= v.p
), above AS (
    SELECT ks.k, v.p FROM ks ASOF LEFT JOIN vals v ON ks.k <= v.p
), chosen AS (
    SELECT b.k, CASE WHEN a.p IS NULL OR (b.p IS NOT NULL AND b.k - b.p <= a.p - b.k) THEN b.p ELSE a.p END AS p
    FROM below b JOIN above a ON a.k = b.k
)
SELECT c.k::INTEGER AS k, c.p::INTEGER AS matched_propensity, v.product_id
FROM chosen c JOIN vals v ON v.p = c.p
