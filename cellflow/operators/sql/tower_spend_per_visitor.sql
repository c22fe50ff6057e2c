-- Daily spend at a tower's registers divided by the subscribers seen at the tower.
WITH v AS (
  SELECT CAST(datetime AS DATE) AS date, cell_tower_id, count(DISTINCT msisdn) AS visitors
  FROM pings WHERE datetime IS NOT NULL AND cell_tower_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT CAST(datetime AS DATE) AS date, cell_tower_id, sum(CAST(round(amount * 100) AS BIGINT)) AS c
  FROM cashless JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) USING (register_id)
  WHERE datetime IS NOT NULL AND cell_tower_id IS NOT NULL GROUP BY ALL
)
SELECT date, cell_tower_id, coalesce(visitors, 0) AS visitors, CAST(coalesce(c, 0) AS DOUBLE) / 100 AS total_amount,
       CASE WHEN visitors > 0 THEN round(CAST(coalesce(c, 0) AS DOUBLE) / visitors) / 100 END AS spend_per_visitor
FROM v FULL JOIN s USING (date, cell_tower_id)
