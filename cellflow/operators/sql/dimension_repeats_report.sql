-- Rows, distinct keys, repeated whole rows and the largest key multiplicity of each reference list.
SELECT 'msisdns' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM msisdns)) AS BIGINT) AS repeated_rows,
       CAST((SELECT max(k) FROM (SELECT count(*) AS k FROM msisdns GROUP BY msisdn)) AS BIGINT) AS max_rows_per_key
FROM msisdns
UNION ALL
SELECT 'towers', count(*), count(DISTINCT cell_tower_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM towers)),
       (SELECT max(k) FROM (SELECT count(*) AS k FROM towers GROUP BY cell_tower_id))
FROM towers
UNION ALL
SELECT 'registers', count(*), count(DISTINCT register_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registers)),
       (SELECT max(k) FROM (SELECT count(*) AS k FROM registers GROUP BY register_id))
FROM registers
