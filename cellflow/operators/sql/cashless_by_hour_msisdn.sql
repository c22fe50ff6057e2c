-- Payment count and money per UTC date, hour and subscriber.
WITH t AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         msisdn, CAST(round(amount * 100) AS BIGINT) AS c
  FROM cashless
)
SELECT date, hour, msisdn,
       CAST(count(*) AS BIGINT) AS log_count,
       CAST(sum(c) AS DOUBLE) / 100 AS total_amount,
       CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 AS avg_amount,
       CAST(max(c) AS DOUBLE) / 100 AS max_amount
FROM t
GROUP BY ALL
