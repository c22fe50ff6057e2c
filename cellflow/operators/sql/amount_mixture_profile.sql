-- Count, mean, extremes and the shares of large and negative payment amounts.
SELECT CAST(count(amount) AS BIGINT) AS amount_rows,
       avg(amount) AS mean_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       CAST(count(*) FILTER (WHERE amount >= 500) AS DOUBLE) / nullif(count(amount), 0) AS share_500_plus,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / nullif(count(amount), 0) AS share_negative
FROM cashless
