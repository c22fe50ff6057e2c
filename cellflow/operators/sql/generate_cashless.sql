-- 100,000 synthetic payments on 2024-03-10 UTC. Time as for pings with seeds 51, 52, 53;
-- subscriber and register at uniform indexes (seeds 54, 55) of the key-ordered lists, every
-- row counted; amount: with u(56) < 0.95 uniform on [10, 500) from u(57), else on [500, 5000)
-- from u(58), rounded half up to the cent.
WITH m AS (SELECT msisdn, row_number() OVER (ORDER BY msisdn NULLS FIRST) - 1 AS idx FROM msisdns),
r AS (SELECT register_id, row_number() OVER (ORDER BY register_id NULLS FIRST) - 1 AS idx FROM registers),
n AS (SELECT (SELECT count(*) FROM msisdns) AS nm, (SELECT count(*) FROM registers) AS nr),
u AS (
  SELECT range AS id,
         CAST(('0x' || substr(md5('51:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS uh,
         CAST(('0x' || substr(md5('52:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS um,
         CAST(('0x' || substr(md5('53:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS us,
         CAST(('0x' || substr(md5('54:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u_m,
         CAST(('0x' || substr(md5('55:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u_r,
         CAST(('0x' || substr(md5('56:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS ub,
         CAST(('0x' || substr(md5('57:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS ulo,
         CAST(('0x' || substr(md5('58:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS uhi
  FROM range(100000)
), e AS (
  SELECT id, u_m, u_r,
         len(list_filter([30, 45, 53, 59, 66, 81, 121, 211, 371, 591, 831, 1061, 1261, 1441, 1621,
                          1811, 2021, 2271, 2541, 2781, 2971, 3111, 3201],
                         lambda c: c <= uh * 3256)) AS h,
         CAST(floor(um * 60) AS BIGINT) AS mi, CAST(floor(us * 60) AS BIGINT) AS s,
         floor(CASE WHEN ub < 0.95 THEN 10.0 + ulo * 490.0 ELSE 500.0 + uhi * 4500.0 END * 100 + 0.5) / 100 AS amount
  FROM u
)
SELECT 'L-' || lpad(CAST(e.id AS VARCHAR), 12, '0') AS log_id,
       make_timestamptz(1710028800000000 + (e.h * 3600 + e.mi * 60 + e.s) * 1000000) AS datetime,
       r.register_id, m.msisdn, e.amount
FROM e CROSS JOIN n
JOIN r ON r.idx = CAST(floor(e.u_r * n.nr) AS BIGINT)
JOIN m ON m.idx = CAST(floor(e.u_m * n.nm) AS BIGINT)
