-- Moves between consecutive pings of a subscriber, by the hour of the later ping.
WITH p AS (
  SELECT *, lag(cell_tower_id) OVER (PARTITION BY msisdn ORDER BY datetime, cell_tower_id) AS from_tower
  FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL AND cell_tower_id IS NOT NULL
)
SELECT CAST(datetime AS DATE) AS date, date_trunc('hour', datetime) AS hour, from_tower, cell_tower_id AS to_tower,
       count(*) AS handover_count, count(DISTINCT msisdn) AS distinct_msisdns
FROM p WHERE from_tower <> cell_tower_id GROUP BY ALL
