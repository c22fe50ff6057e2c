-- Daily spend per tower, towers reached through distinct register pairs.
WITH t AS (
  SELECT CAST(timezone('UTC', c.datetime) AS DATE) AS date,
         r.cell_tower_id, c.register_id, c.msisdn,
         CAST(round(c.amount * 100) AS BIGINT) AS c
  FROM cashless c
  LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
    ON c.register_id = r.register_id
)
SELECT date, cell_tower_id,
       CAST(count(*) AS BIGINT) AS log_count,
       CAST(sum(c) AS DOUBLE) / 100 AS total_amount,
       CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 AS avg_amount,
       CAST(count(DISTINCT register_id) AS BIGINT) AS distinct_registers,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns
FROM t
GROUP BY ALL
