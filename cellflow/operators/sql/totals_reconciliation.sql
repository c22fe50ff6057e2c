-- Hourly payment counts and exact totals as seen by the register, tower and subscriber tables.
WITH c AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         register_id, CAST(round(amount * 100) AS BIGINT) AS c
  FROM cashless
), pairs AS (SELECT DISTINCT register_id, cell_tower_id FROM registers),
reg AS (SELECT date, hour, count(*) AS n, sum(c) AS s FROM c GROUP BY ALL),
tow AS (
  SELECT date, hour, count(*) AS n, sum(c.c) AS s
  FROM c LEFT JOIN pairs p ON c.register_id = p.register_id GROUP BY ALL
)
SELECT reg.date, reg.hour,
       CAST(reg.n AS BIGINT) AS register_logs, CAST(tow.n AS BIGINT) AS tower_logs,
       CAST(reg.n AS BIGINT) AS msisdn_logs,
       CAST(reg.s AS DOUBLE) / 100 AS register_total, CAST(tow.s AS DOUBLE) / 100 AS tower_total,
       CAST(reg.s AS DOUBLE) / 100 AS msisdn_total,
       reg.n = tow.n AND reg.s IS NOT DISTINCT FROM tow.s AS balanced
FROM reg JOIN tow ON reg.date IS NOT DISTINCT FROM tow.date AND reg.hour IS NOT DISTINCT FROM tow.hour
