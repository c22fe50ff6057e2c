-- Rows and share of rows per UTC hour of day for pings and payments, all 24 hours listed.
WITH h AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
e AS (
  SELECT 'pings' AS table_name, hour(timezone('UTC', datetime)) AS hod FROM pings WHERE datetime IS NOT NULL
  UNION ALL
  SELECT 'cashless', hour(timezone('UTC', datetime)) FROM cashless WHERE datetime IS NOT NULL
), t AS (SELECT DISTINCT table_name FROM (VALUES ('pings'), ('cashless')) v(table_name)),
n AS (SELECT table_name, count(*) AS total FROM e GROUP BY ALL),
c AS (SELECT table_name, hod, count(*) AS k FROM e GROUP BY ALL)
SELECT t.table_name, h.hour_of_day,
       CAST(coalesce(c.k, 0) AS BIGINT) AS row_count,
       CAST(coalesce(c.k, 0) AS DOUBLE) / n.total AS share
FROM t CROSS JOIN h
LEFT JOIN c ON c.table_name = t.table_name AND c.hod = h.hour_of_day
LEFT JOIN n ON n.table_name = t.table_name
