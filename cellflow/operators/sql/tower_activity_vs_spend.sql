-- Per UTC hour and tower: ping presence, spend at the tower's registers, and subscribers seen in both.
WITH pb AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour, cell_tower_id, msisdn
  FROM pings
), cb AS (
  SELECT CAST(timezone('UTC', c.datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', c.datetime)) AS hour,
         r.cell_tower_id, c.msisdn, CAST(round(c.amount * 100) AS BIGINT) AS c
  FROM cashless c
  LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
), p AS (
  SELECT date, hour, cell_tower_id, count(*) AS ping_count, count(DISTINCT msisdn) AS pinging_msisdns
  FROM pb GROUP BY ALL
), s AS (
  SELECT date, hour, cell_tower_id, count(*) AS log_count, sum(c) AS total
  FROM cb GROUP BY ALL
), b AS (
  SELECT date, hour, cell_tower_id, count(*) AS paying_pingers
  FROM (SELECT date, hour, cell_tower_id, msisdn FROM pb WHERE msisdn IS NOT NULL
        INTERSECT
        SELECT date, hour, cell_tower_id, msisdn FROM cb WHERE msisdn IS NOT NULL)
  GROUP BY ALL
), k AS (
  SELECT date, hour, cell_tower_id FROM p UNION SELECT date, hour, cell_tower_id FROM s
)
SELECT k.date, k.hour, k.cell_tower_id,
       CAST(coalesce(p.ping_count, 0) AS BIGINT) AS ping_count,
       CAST(coalesce(p.pinging_msisdns, 0) AS BIGINT) AS pinging_msisdns,
       CAST(coalesce(s.log_count, 0) AS BIGINT) AS log_count,
       CAST(s.total AS DOUBLE) / 100 AS total_amount,
       CAST(coalesce(b.paying_pingers, 0) AS BIGINT) AS paying_pingers
FROM k
LEFT JOIN p ON k.date IS NOT DISTINCT FROM p.date AND k.hour IS NOT DISTINCT FROM p.hour
           AND k.cell_tower_id IS NOT DISTINCT FROM p.cell_tower_id
LEFT JOIN s ON k.date IS NOT DISTINCT FROM s.date AND k.hour IS NOT DISTINCT FROM s.hour
           AND k.cell_tower_id IS NOT DISTINCT FROM s.cell_tower_id
LEFT JOIN b ON k.date IS NOT DISTINCT FROM b.date AND k.hour IS NOT DISTINCT FROM b.hour
           AND k.cell_tower_id IS NOT DISTINCT FROM b.cell_tower_id
