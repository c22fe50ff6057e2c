-- Pings set aside with the first reason that applies; all other rows are clean.
WITH j AS (
  SELECT p.*, p.cell_tower_id IN (SELECT cell_tower_id FROM towers) AS known
  FROM pings p
)
SELECT ping_id, datetime, cell_tower_id, msisdn,
       CASE WHEN datetime IS NULL THEN 'null_datetime'
            WHEN cell_tower_id IS NULL THEN 'null_tower'
            WHEN msisdn IS NULL THEN 'null_msisdn'
            ELSE 'unknown_tower' END AS reason
FROM j
WHERE datetime IS NULL OR cell_tower_id IS NULL OR msisdn IS NULL OR NOT known
