-- 20,000 ids, each given the subscriber at index floor(u(44, id) * rows); u is the MD5 draw
-- (first 13 hex digits of md5('<seed>:<id>') over 2^52).
WITH d AS (
  SELECT msisdn, row_number() OVER (ORDER BY msisdn NULLS FIRST) - 1 AS idx FROM msisdns
), n AS (SELECT count(*) AS rows FROM msisdns),
draws AS (
  SELECT range AS id,
         CAST(('0x' || substr(md5('44:' || CAST(range AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS u
  FROM range(20000)
)
SELECT draws.id, d.msisdn
FROM draws CROSS JOIN n
JOIN d ON d.idx = CAST(floor(draws.u * n.rows) AS BIGINT)
