-- Consecutive pings more than 20 km apart that would need more than 1000 km/h.
WITH p AS (
  SELECT DISTINCT msisdn, datetime, cell_tower_id, latitude, longitude FROM pings JOIN tower_sites USING (cell_tower_id)
  WHERE msisdn IS NOT NULL AND datetime IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), q AS (
  SELECT *, lag(datetime) OVER w AS from_time, lag(cell_tower_id) OVER w AS from_tower, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
  FROM p WINDOW w AS (PARTITION BY msisdn ORDER BY datetime, cell_tower_id)
), d AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) AS distance_km
  FROM q
)
SELECT msisdn, from_time, from_tower, datetime AS to_time, cell_tower_id AS to_tower, distance_km
FROM d WHERE distance_km > 20 AND distance_km > 1000 * (epoch_us(datetime) - epoch_us(from_time)) / 3.6e9
