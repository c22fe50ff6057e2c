-- Each subscriber's most frequent tower between 00:00 and 06:00 UTC, ties to the smaller tower.
WITH c AS (
  SELECT msisdn, cell_tower_id, count(*) AS n
  FROM pings
  WHERE msisdn IS NOT NULL AND cell_tower_id IS NOT NULL AND datetime IS NOT NULL
    AND hour(timezone('UTC', datetime)) < 6
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY n DESC, cell_tower_id) AS rn,
         sum(n) OVER (PARTITION BY msisdn) AS night_pings,
         count(*) OVER (PARTITION BY msisdn) AS night_towers
  FROM c
)
SELECT msisdn, cell_tower_id AS home_tower, CAST(n AS BIGINT) AS home_pings,
       CAST(night_pings AS BIGINT) AS night_pings, CAST(night_towers AS BIGINT) AS night_towers
FROM r
WHERE rn = 1
