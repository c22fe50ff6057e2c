-- Pings whose draw from md5('71:' || ping_id) is below 0.01; copies of an event go together.
SELECT ping_id, datetime, cell_tower_id, msisdn
FROM pings
WHERE CAST(('0x' || substr(md5('71:' || ping_id), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.01
