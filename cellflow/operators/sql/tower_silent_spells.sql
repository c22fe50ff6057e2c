WITH span AS (SELECT min(datetime) AS t0, max(datetime) AS t1 FROM pings),
times AS (
  SELECT cell_tower_id, datetime FROM pings WHERE datetime IS NOT NULL AND cell_tower_id IN (SELECT cell_tower_id FROM towers)
  UNION SELECT cell_tower_id, t0 FROM towers, span WHERE t0 IS NOT NULL
  UNION SELECT cell_tower_id, t1 FROM towers, span WHERE t1 IS NOT NULL
),
spells AS (
  SELECT cell_tower_id, datetime AS silence_start, lead(datetime) OVER (PARTITION BY cell_tower_id ORDER BY datetime) AS silence_end FROM times
)
SELECT cell_tower_id, silence_start, silence_end,
  silence_end = t1 AND NOT EXISTS (SELECT 1 FROM pings p WHERE p.cell_tower_id = s.cell_tower_id AND p.datetime = t1) AS ongoing
FROM spells s, span WHERE silence_end - silence_start > INTERVAL 12 HOUR
