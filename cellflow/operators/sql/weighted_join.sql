-- 20,000 draws u(61, id) * total, each matched to the tower whose weight slice holds it.
WITH w AS (
  SELECT cell_tower_id, coalesce(CAST(weight AS DECIMAL(38, 9)), 0) AS w FROM towers
), b AS (
  SELECT cell_tower_id,
         CAST(coalesce(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS lo,
         CAST(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS hi
  FROM w
), t AS (SELECT CAST(sum(w) AS DOUBLE) AS total FROM w),
draws AS (
  SELECT range AS id,
         CAST(('0x' || substr(md5('61:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 * t.total AS rnd
  FROM range(20000) CROSS JOIN t
)
SELECT draws.id, b.cell_tower_id
FROM draws LEFT JOIN b ON draws.rnd >= b.lo AND draws.rnd < b.hi AND b.hi > b.lo
