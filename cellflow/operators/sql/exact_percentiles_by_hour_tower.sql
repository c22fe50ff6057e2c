-- Exact nearest-rank median and 95th percentile of amount per UTC hour and tower.
WITH t AS (
  SELECT CAST(timezone('UTC', c.datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', c.datetime)) AS hour,
         r.cell_tower_id, CAST(round(c.amount * 100) AS BIGINT) AS c
  FROM cashless c
  LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour, cell_tower_id ORDER BY c) AS rn,
         count(c) OVER (PARTITION BY date, hour, cell_tower_id) AS n
  FROM t
)
SELECT date, hour, cell_tower_id,
       CAST(count(c) AS BIGINT) AS amount_rows,
       CAST(max(CASE WHEN c IS NOT NULL AND rn = (n + 1) // 2 THEN c END) AS DOUBLE) / 100 AS p50_amount,
       CAST(max(CASE WHEN c IS NOT NULL AND rn = (95 * n + 99) // 100 THEN c END) AS DOUBLE) / 100 AS p95_amount
FROM ranked
GROUP BY ALL
