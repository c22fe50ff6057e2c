WITH payments AS (SELECT DISTINCT log_id, datetime, register_id, msisdn FROM cashless),
seen AS (
  SELECT p.log_id, max(g.datetime) AS last_seen
  FROM payments p JOIN pings g ON g.msisdn = p.msisdn AND g.datetime <= p.datetime AND g.datetime >= p.datetime - INTERVAL 1 HOUR
  WHERE g.cell_tower_id IS NOT NULL GROUP BY p.log_id
),
places AS (
  SELECT s.log_id, s.last_seen, min(g.cell_tower_id) AS handset_tower
  FROM seen s JOIN payments p USING (log_id) JOIN pings g ON g.msisdn = p.msisdn AND g.datetime = s.last_seen
  GROUP BY ALL
)
SELECT p.log_id, p.datetime, p.register_id, p.msisdn, last_seen, handset_tower,
  CASE WHEN handset_tower IS NULL OR p.register_id IS NULL OR p.register_id NOT IN (SELECT register_id FROM registers WHERE cell_tower_id IS NOT NULL) THEN NULL
       ELSE EXISTS (SELECT 1 FROM registers r WHERE r.register_id = p.register_id AND r.cell_tower_id = handset_tower) END AS at_register
FROM payments p LEFT JOIN places USING (log_id)
