-- Distance between a subscriber's consecutive pings by the date of the later one, and the farthest from home.
WITH s AS (
  SELECT * FROM tower_sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), n AS (
  SELECT msisdn, cell_tower_id, count(*) AS n FROM pings
  WHERE msisdn IS NOT NULL AND cell_tower_id IS NOT NULL AND hour(timezone('UTC', datetime)) < 6 GROUP BY ALL
), h AS (
  SELECT msisdn, latitude AS hlat, longitude AS hlon
  FROM (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY n DESC, cell_tower_id) = 1) JOIN s USING (cell_tower_id)
), p AS (
  SELECT msisdn, datetime, latitude, longitude, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
  FROM pings JOIN s USING (cell_tower_id) WHERE msisdn IS NOT NULL AND datetime IS NOT NULL
  WINDOW w AS (PARTITION BY msisdn ORDER BY datetime, cell_tower_id)
)
SELECT msisdn, CAST(timezone('UTC', datetime) AS DATE) AS date, coalesce(sum(CASE WHEN lat IS NOT NULL THEN
         2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) END), 0) AS distance_km,
       max(CASE WHEN hlat IS NOT NULL THEN
         2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - hlat) / 2) ** 2
         + cos(radians(hlat)) * cos(radians(latitude)) * sin(radians(longitude - hlon) / 2) ** 2))) END) AS from_home_km
FROM p LEFT JOIN h USING (msisdn) GROUP BY ALL
