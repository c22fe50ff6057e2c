-- Ping count and distinct subscribers per UTC date, hour and tower.
SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
       date_trunc('hour', timezone('UTC', datetime)) AS hour,
       cell_tower_id,
       CAST(count(*) AS BIGINT) AS ping_count,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns
FROM pings
GROUP BY ALL
