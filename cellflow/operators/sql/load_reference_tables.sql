-- Rows and distinct non-NULL keys of the three reference lists.
SELECT 'msisdns' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_keys FROM msisdns
UNION ALL SELECT 'towers', count(*), count(DISTINCT cell_tower_id) FROM towers
UNION ALL SELECT 'registers', count(*), count(DISTINCT register_id) FROM registers
