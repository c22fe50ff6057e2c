-- Payment statistics per UTC date, hour and register, money in whole cents.
WITH t AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         register_id AS k, msisdn, CAST(round(amount * 100) AS BIGINT) AS c
  FROM cashless
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, hour, k ORDER BY c) AS rn,
         count(c) OVER (PARTITION BY date, hour, k) AS n
  FROM t
)
SELECT date, hour, k AS register_id,
       CAST(count(*) AS BIGINT) AS log_count,
       CAST(sum(c) AS DOUBLE) / 100 AS total_amount,
       CAST(sign(sum(c)) * ((2 * abs(sum(c)) + count(c)) // (2 * count(c))) AS DOUBLE) / 100 AS avg_amount,
       CAST(min(c) AS DOUBLE) / 100 AS min_amount,
       CAST(max(c) AS DOUBLE) / 100 AS max_amount,
       CAST(max(CASE WHEN c IS NOT NULL AND rn = (n + 1) // 2 THEN c END) AS DOUBLE) / 100 AS p50_amount,
       CAST(max(CASE WHEN c IS NOT NULL AND rn = (95 * n + 99) // 100 THEN c END) AS DOUBLE) / 100 AS p95_amount,
       CAST(count(DISTINCT msisdn) AS BIGINT) AS distinct_msisdns
FROM ranked
GROUP BY ALL
