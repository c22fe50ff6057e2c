-- Runs of pings at one tower without a gap of more than 30 minutes.
WITH p AS (
  SELECT msisdn, cell_tower_id, datetime, lag(cell_tower_id) OVER w AS tower_before, lag(datetime) OVER w AS time_before
  FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL AND cell_tower_id IS NOT NULL
  WINDOW w AS (PARTITION BY msisdn ORDER BY datetime, cell_tower_id)
), s AS (
  SELECT *, sum(CASE WHEN tower_before = cell_tower_id AND datetime <= time_before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY msisdn ORDER BY datetime, cell_tower_id) AS session
  FROM p
)
SELECT msisdn, cell_tower_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS ping_count
FROM s GROUP BY msisdn, cell_tower_id, session
