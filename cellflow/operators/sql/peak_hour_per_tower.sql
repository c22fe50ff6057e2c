-- Each tower's busiest UTC hour of day pooled over all dates, ties to the smaller hour.
WITH c AS (
  SELECT cell_tower_id, hour(timezone('UTC', datetime)) AS h, count(*) AS n
  FROM pings
  WHERE cell_tower_id IS NOT NULL AND datetime IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cell_tower_id ORDER BY n DESC, h) AS rn,
         sum(n) OVER (PARTITION BY cell_tower_id) AS total
  FROM c
)
SELECT cell_tower_id, CAST(h AS INTEGER) AS peak_hour, CAST(n AS BIGINT) AS peak_pings,
       CAST(total AS BIGINT) AS total_pings
FROM r
WHERE rn = 1
