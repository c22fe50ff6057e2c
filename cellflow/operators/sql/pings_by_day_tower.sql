-- Pings, distinct subscribers and active UTC hours per UTC date and tower.
SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
       cell_tower_id,
       CAST(count(*) AS BIGINT) AS ping_count,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', datetime))) AS BIGINT) AS active_hours
FROM pings
GROUP BY ALL
