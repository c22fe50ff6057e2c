-- Per subscriber and UTC date: pings, distinct towers, payments and net spend.
WITH p AS (
  SELECT msisdn, CAST(timezone('UTC', datetime) AS DATE) AS date,
         count(*) AS ping_count, count(DISTINCT cell_tower_id) AS distinct_towers
  FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
), c AS (
  SELECT msisdn, CAST(timezone('UTC', datetime) AS DATE) AS date,
         count(*) AS log_count, sum(CAST(round(amount * 100) AS BIGINT)) AS net
  FROM cashless WHERE msisdn IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.msisdn, c.msisdn) AS msisdn, coalesce(p.date, c.date) AS date,
       CAST(coalesce(ping_count, 0) AS BIGINT) AS ping_count,
       CAST(coalesce(distinct_towers, 0) AS BIGINT) AS distinct_towers,
       CAST(coalesce(log_count, 0) AS BIGINT) AS log_count,
       CAST(net AS DOUBLE) / 100 AS net_amount
FROM p FULL JOIN c ON p.msisdn = c.msisdn AND p.date = c.date
