-- Payment amounts that are NULL, refunds, zero, small, large or not in whole cents.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amount,
       CAST(count(*) FILTER (WHERE amount > 0 AND amount < 10) AS BIGINT) AS below_10,
       CAST(count(*) FILTER (WHERE amount > 5000) AS BIGINT) AS above_5000,
       CAST(count(*) FILTER (WHERE abs(amount - round(amount, 2)) > 1e-6) AS BIGINT) AS not_whole_cents
FROM cashless
