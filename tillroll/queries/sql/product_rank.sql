WITH RECURSIVE pairs AS MATERIALIZED @basket_pairs,
links AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY stock_code) AS share
    FROM (SELECT product_a AS stock_code, product_b AS target, pair_baskets AS weight FROM pairs
          UNION ALL SELECT product_b, product_a, pair_baskets FROM pairs)
),
nodes AS (SELECT stock_code, count(*) AS neighbours FROM links GROUP BY stock_code),
scores (iteration, stock_code, score) AS (
    SELECT 0, stock_code, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores JOIN links USING (stock_code)
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT stock_code, score, neighbours FROM scores JOIN nodes USING (stock_code) WHERE iteration = 20
