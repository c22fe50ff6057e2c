-- The ten subscribers with the highest net spend per UTC date, ties to the smaller msisdn.
WITH s AS (
  SELECT CAST(timezone('UTC', datetime) AS DATE) AS date, msisdn,
         sum(CAST(round(amount * 100) AS BIGINT)) AS net, count(*) AS log_count
  FROM cashless
  WHERE datetime IS NOT NULL AND msisdn IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY net DESC, msisdn) AS rank FROM s
)
SELECT date, CAST(rank AS INTEGER) AS rank, msisdn,
       CAST(net AS DOUBLE) / 100 AS net_amount, CAST(log_count AS BIGINT) AS log_count
FROM r
WHERE rank <= 10
