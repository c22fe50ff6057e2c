-- Row counts of the four hourly tables: one row per occurring UTC hour and key.
WITH ct AS (
  SELECT c.datetime, r.cell_tower_id
  FROM cashless c
  LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
)
SELECT 'pings_by_hour_tower' AS table_name,
       CAST((SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', datetime)), cell_tower_id FROM pings)) AS BIGINT) AS row_count
UNION ALL
SELECT 'cashless_by_hour_register',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', datetime)), register_id FROM cashless))
UNION ALL
SELECT 'cashless_by_hour_tower',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', datetime)), cell_tower_id FROM ct))
UNION ALL
SELECT 'cashless_by_hour_msisdn',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', timezone('UTC', datetime)), msisdn FROM cashless))
