-- The five towers with most pings in each UTC hour, ties to the smaller tower id.
WITH c AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         cell_tower_id, count(*) AS ping_count
  FROM pings
  WHERE datetime IS NOT NULL AND cell_tower_id IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY ping_count DESC, cell_tower_id) AS rank
  FROM c
)
SELECT date, hour, CAST(rank AS INTEGER) AS rank, cell_tower_id, CAST(ping_count AS BIGINT) AS ping_count
FROM r
WHERE rank <= 5
