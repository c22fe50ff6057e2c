-- Each tower's slice [lower, upper) of the running weight in tower order, NULL weight as 0.
WITH w AS (
  SELECT cell_tower_id, weight, coalesce(CAST(weight AS DECIMAL(38, 9)), 0) AS w FROM towers
)
SELECT cell_tower_id, weight,
       CAST(coalesce(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS _w_lower,
       CAST(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS _w_upper
FROM w
