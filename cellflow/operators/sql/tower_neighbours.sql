-- The six nearest other towers, from all pairs.
WITH s AS (
  SELECT DISTINCT cell_tower_id, latitude, longitude FROM tower_sites SEMI JOIN towers USING (cell_tower_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), d AS (
  SELECT a.cell_tower_id, b.cell_tower_id AS neighbour, CAST(round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM s a JOIN s b ON a.cell_tower_id <> b.cell_tower_id
)
SELECT cell_tower_id, row_number() OVER (PARTITION BY cell_tower_id ORDER BY distance_m, neighbour) AS position, neighbour, distance_m
FROM d QUALIFY position <= 6
