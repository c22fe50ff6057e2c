-- Register-hours spending more than three population deviations above the register's mean hour.
WITH h AS (
  SELECT register_id, CAST(timezone('UTC', datetime) AS DATE) AS date,
         date_trunc('hour', timezone('UTC', datetime)) AS hour,
         CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
  FROM cashless
  WHERE register_id IS NOT NULL AND datetime IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), st AS (
  SELECT *, avg(total_amount) OVER (PARTITION BY register_id) AS mean_total,
         stddev_pop(total_amount) OVER (PARTITION BY register_id) AS sd_total
  FROM h
)
SELECT register_id, date, hour, total_amount, mean_total, sd_total
FROM st
WHERE sd_total > 0 AND total_amount > mean_total + 3 * sd_total
