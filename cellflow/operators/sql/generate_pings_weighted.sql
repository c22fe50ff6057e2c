-- As the uniform ping generator, except that each tower is the one whose weight slice holds
-- u(45, id) * total weight.
WITH m AS (SELECT msisdn, row_number() OVER (ORDER BY msisdn NULLS FIRST) - 1 AS idx FROM msisdns),
w AS (SELECT cell_tower_id, coalesce(CAST(weight AS DECIMAL(38, 9)), 0) AS w FROM towers),
b AS (
  SELECT cell_tower_id,
         CAST(coalesce(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS lo,
         CAST(sum(w) OVER (ORDER BY cell_tower_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS hi
  FROM w
), tot AS (SELECT CAST(sum(w) AS DOUBLE) AS total FROM w),
n AS (SELECT count(*) AS nm FROM msisdns),
u AS (
  SELECT range AS id,
         CAST(('0x' || substr(md5('41:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS uh,
         CAST(('0x' || substr(md5('42:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS um,
         CAST(('0x' || substr(md5('43:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS us,
         CAST(('0x' || substr(md5('44:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u_m,
         CAST(('0x' || substr(md5('45:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u_t
  FROM range(500000)
), e AS (
  SELECT id, u_m, u_t,
         len(list_filter([30, 45, 53, 59, 66, 81, 121, 211, 371, 591, 831, 1061, 1261, 1441, 1621,
                          1811, 2021, 2271, 2541, 2781, 2971, 3111, 3201],
                         lambda c: c <= uh * 3256)) AS h,
         CAST(floor(um * 60) AS BIGINT) AS mi, CAST(floor(us * 60) AS BIGINT) AS s
  FROM u
)
SELECT 'P-' || lpad(CAST(e.id AS VARCHAR), 12, '0') AS ping_id,
       make_timestamptz(1710028800000000 + (e.h * 3600 + e.mi * 60 + e.s) * 1000000) AS datetime,
       b.cell_tower_id, m.msisdn
FROM e CROSS JOIN n CROSS JOIN tot
JOIN b ON e.u_t * tot.total >= b.lo AND e.u_t * tot.total < b.hi AND b.hi > b.lo
JOIN m ON m.idx = CAST(floor(e.u_m * n.nm) AS BIGINT)
