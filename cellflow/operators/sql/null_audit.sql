-- Rows with a NULL key or event time in pings, payments and payments with their towers.
SELECT 'pings' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE cell_tower_id IS NULL OR msisdn IS NULL OR datetime IS NULL) AS BIGINT) AS null_rows
FROM pings
UNION ALL
SELECT 'cashless', count(*),
       count(*) FILTER (WHERE register_id IS NULL OR msisdn IS NULL OR datetime IS NULL)
FROM cashless
UNION ALL
SELECT 'cashless_with_tower', count(*),
       count(*) FILTER (WHERE r.cell_tower_id IS NULL OR c.msisdn IS NULL OR c.datetime IS NULL)
FROM cashless c
LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
  ON c.register_id = r.register_id
