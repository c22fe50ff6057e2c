-- 500,000 synthetic pings on 2024-03-10 UTC. Hour of day: the first hour whose running weight
-- (hundredths, total 3256) exceeds u(41, id) * 3256; minute and second uniform from seeds 42
-- and 43; subscriber and tower at uniform indexes (seeds 44, 45) of the key-ordered lists.
WITH m AS (SELECT msisdn, row_number() OVER (ORDER BY msisdn NULLS FIRST) - 1 AS idx FROM msisdns),
t AS (SELECT cell_tower_id, row_number() OVER (ORDER BY cell_tower_id NULLS FIRST) - 1 AS idx FROM towers),
n AS (SELECT (SELECT count(*) FROM msisdns) AS nm, (SELECT count(*) FROM towers) AS nt),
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
       t.cell_tower_id, m.msisdn
FROM e CROSS JOIN n
JOIN t ON t.idx = CAST(floor(e.u_t * n.nt) AS BIGINT)
JOIN m ON m.idx = CAST(floor(e.u_m * n.nm) AS BIGINT)
