-- Daily payment count and money statistics per register, money in whole cents.
WITH t AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         register_id, msisdn, CAST(round(amount * 100) AS BIGINT) AS c
  FROM cashless
)
SELECT date, register_id,
       CAST(count(*) AS BIGINT) AS log_count,
       CAST(sum(c) AS DOUBLE) / 100 AS total_amount,
       CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 AS avg_amount,
       CAST(min(c) AS DOUBLE) / 100 AS min_amount,
       CAST(max(c) AS DOUBLE) / 100 AS max_amount,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns
FROM t
GROUP BY ALL
