-- Payments set aside with the first reason that applies; refunds and voids are not errors.
WITH j AS (
  SELECT c.*, c.register_id IN (SELECT register_id FROM registers) AS known
  FROM cashless c
)
SELECT log_id, datetime, register_id, msisdn, amount,
       CASE WHEN datetime IS NULL THEN 'null_datetime'
            WHEN register_id IS NULL THEN 'null_register'
            WHEN msisdn IS NULL THEN 'null_msisdn'
            WHEN amount IS NULL THEN 'null_amount'
            ELSE 'unknown_register' END AS reason
FROM j
WHERE datetime IS NULL OR register_id IS NULL OR msisdn IS NULL OR amount IS NULL OR NOT known
