-- Daily spend per tower and its running total over the span.
WITH d AS (
  SELECT r.cell_tower_id, CAST(timezone('UTC', c.datetime) AS DATE) AS date,
         coalesce(sum(CAST(round(c.amount * 100) AS BIGINT)), 0) AS s
  FROM cashless c
  JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
  WHERE r.cell_tower_id IS NOT NULL AND c.datetime IS NOT NULL
  GROUP BY ALL
)
SELECT cell_tower_id, date, CAST(s AS DOUBLE) / 100 AS daily_total,
       CAST(sum(s) OVER (PARTITION BY cell_tower_id ORDER BY date) AS DOUBLE) / 100 AS running_total
FROM d
