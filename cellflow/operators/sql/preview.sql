-- First five rows of the per-tower hourly spend table in key order, NULLs first.
WITH t AS (
  SELECT CAST(timezone('UTC', c.datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', c.datetime)) AS hour,
         r.cell_tower_id AS k, c.register_id, c.msisdn,
         CAST(round(c.amount * 100) AS BIGINT) AS c
  FROM cashless c
  LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour, k ORDER BY c) AS rn,
         count(c) OVER (PARTITION BY date, hour, k) AS n
  FROM t
), tower_hours AS (
  SELECT date, hour, k AS cell_tower_id,
         CAST(count(*) AS BIGINT) AS log_count,
         CAST(sum(c) AS DOUBLE) / 100 AS total_amount,
         CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 AS avg_amount,
         CAST(min(c) AS DOUBLE) / 100 AS min_amount,
         CAST(max(c) AS DOUBLE) / 100 AS max_amount,
         CAST(max(CASE WHEN c IS NOT NULL AND rn = (n + 1) // 2 THEN c END) AS DOUBLE) / 100 AS p50_amount,
         CAST(max(CASE WHEN c IS NOT NULL AND rn = (95 * n + 99) // 100 THEN c END) AS DOUBLE) / 100 AS p95_amount,
         CAST(count(DISTINCT register_id) AS BIGINT) AS distinct_registers,
         CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns
  FROM ranked
  GROUP BY ALL
)
SELECT * FROM tower_hours
ORDER BY date NULLS FIRST, hour NULLS FIRST, cell_tower_id NULLS FIRST
LIMIT 5
