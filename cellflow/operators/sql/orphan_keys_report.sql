-- NULL and dangling keys for each of the five references between tables.
WITH t AS (SELECT DISTINCT cell_tower_id AS k FROM towers),
     m AS (SELECT DISTINCT msisdn AS k FROM msisdns),
     r AS (SELECT DISTINCT register_id AS k FROM registers)
SELECT 'pings' AS table_name, 'cell_tower_id' AS column_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(f.cell_tower_id) AS BIGINT) AS null_rows,
       CAST(count(f.cell_tower_id) FILTER (WHERE d.k IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.cell_tower_id) FILTER (WHERE d.k IS NULL) AS BIGINT) AS distinct_orphans
FROM pings f LEFT JOIN t d ON f.cell_tower_id = d.k
UNION ALL
SELECT 'pings', 'msisdn', count(*), count(*) - count(f.msisdn),
       count(f.msisdn) FILTER (WHERE d.k IS NULL), count(DISTINCT f.msisdn) FILTER (WHERE d.k IS NULL)
FROM pings f LEFT JOIN m d ON f.msisdn = d.k
UNION ALL
SELECT 'cashless', 'register_id', count(*), count(*) - count(f.register_id),
       count(f.register_id) FILTER (WHERE d.k IS NULL), count(DISTINCT f.register_id) FILTER (WHERE d.k IS NULL)
FROM cashless f LEFT JOIN r d ON f.register_id = d.k
UNION ALL
SELECT 'cashless', 'msisdn', count(*), count(*) - count(f.msisdn),
       count(f.msisdn) FILTER (WHERE d.k IS NULL), count(DISTINCT f.msisdn) FILTER (WHERE d.k IS NULL)
FROM cashless f LEFT JOIN m d ON f.msisdn = d.k
UNION ALL
SELECT 'registers', 'cell_tower_id', count(*), count(*) - count(f.cell_tower_id),
       count(f.cell_tower_id) FILTER (WHERE d.k IS NULL), count(DISTINCT f.cell_tower_id) FILTER (WHERE d.k IS NULL)
FROM registers f LEFT JOIN t d ON f.cell_tower_id = d.k
