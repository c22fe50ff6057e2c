WITH payments AS (SELECT DISTINCT log_id, datetime, register_id, msisdn FROM cashless),
seen AS (
  SELECT p.log_id, p.register_id, g.cell_tower_id,
    row_number() OVER (PARTITION BY p.log_id ORDER BY g.datetime DESC, g.cell_tower_id) AS place
  FROM payments p JOIN pings g ON g.msisdn = p.msisdn AND g.datetime <= p.datetime AND g.datetime >= p.datetime - INTERVAL 1 HOUR
  WHERE g.cell_tower_id IS NOT NULL AND p.register_id IS NOT NULL
),
votes AS (
  SELECT register_id, cell_tower_id, count(*) AS votes FROM seen
  WHERE place = 1 AND cell_tower_id IN (SELECT cell_tower_id FROM towers) GROUP BY ALL
),
listed AS (SELECT DISTINCT register_id, cell_tower_id FROM registers WHERE cell_tower_id IN (SELECT cell_tower_id FROM towers)),
every AS (SELECT register_id FROM registers UNION SELECT register_id FROM cashless WHERE register_id IS NOT NULL),
counts AS (SELECT e.register_id, count(l.cell_tower_id) AS n FROM every e LEFT JOIN listed l USING (register_id) GROUP BY ALL),
candidates AS (
  SELECT register_id, cell_tower_id, coalesce(v.votes, 0) AS votes FROM listed LEFT JOIN votes v USING (register_id, cell_tower_id)
  UNION ALL
  SELECT register_id, cell_tower_id, votes FROM votes JOIN counts USING (register_id) WHERE n = 0
),
best AS (SELECT *, row_number() OVER (PARTITION BY register_id ORDER BY votes DESC, cell_tower_id) AS place FROM candidates)
SELECT c.register_id, b.cell_tower_id,
  CASE WHEN n = 1 THEN 'listed' WHEN n > 1 THEN 'chosen' WHEN b.cell_tower_id IS NOT NULL THEN 'inferred' ELSE 'unresolved' END AS source,
  coalesce(b.votes, 0) AS votes
FROM counts c LEFT JOIN best b ON b.register_id = c.register_id AND b.place = 1
