-- Pings with their UTC hour start and UTC calendar date.
SELECT ping_id, datetime, cell_tower_id, msisdn,
       date_trunc('hour', timezone('UTC', datetime)) AS hour,
       CAST(timezone('UTC', datetime) AS DATE) AS date
FROM pings
