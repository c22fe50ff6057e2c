-- Network-wide pings, payments, their distinct subscribers and spend per UTC hour.
WITH p AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         count(*) AS ping_count, count(DISTINCT msisdn) AS pinging_msisdns
  FROM pings GROUP BY ALL
), c AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         count(*) AS log_count, count(DISTINCT msisdn) AS paying_msisdns,
         sum(CAST(round(amount * 100) AS BIGINT)) AS s
  FROM cashless GROUP BY ALL
)
SELECT coalesce(p.date, c.date) AS date, coalesce(p.hour, c.hour) AS hour,
       CAST(coalesce(ping_count, 0) AS BIGINT) AS ping_count,
       CAST(coalesce(pinging_msisdns, 0) AS BIGINT) AS pinging_msisdns,
       CAST(coalesce(log_count, 0) AS BIGINT) AS log_count,
       CAST(coalesce(paying_msisdns, 0) AS BIGINT) AS paying_msisdns,
       CAST(s AS DOUBLE) / 100 AS total_amount
FROM p FULL JOIN c
  ON p.date IS NOT DISTINCT FROM c.date AND p.hour IS NOT DISTINCT FROM c.hour
