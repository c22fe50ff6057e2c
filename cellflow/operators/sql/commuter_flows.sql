-- Subscribers per pair of night-time tower and working-hours tower.
WITH p AS (
  SELECT msisdn, cell_tower_id, hour(timezone('UTC', datetime)) AS h, isodow(timezone('UTC', datetime)) AS d
  FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL AND cell_tower_id IS NOT NULL
), home AS (
  SELECT msisdn, cell_tower_id AS home_tower FROM p WHERE h < 6 GROUP BY msisdn, cell_tower_id
  QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY count(*) DESC, cell_tower_id) = 1
), work AS (
  SELECT msisdn, cell_tower_id AS work_tower FROM p WHERE h BETWEEN 9 AND 16 AND d <= 5 GROUP BY msisdn, cell_tower_id
  QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY count(*) DESC, cell_tower_id) = 1
)
SELECT home_tower, work_tower, count(*) AS msisdn_count FROM home JOIN work USING (msisdn) GROUP BY ALL
