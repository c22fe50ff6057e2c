-- Subscribers numbered 0..n-1 in ascending key order, repeated rows on consecutive numbers.
SELECT msisdn, row_number() OVER (ORDER BY msisdn NULLS FIRST) - 1 AS idx
FROM msisdns
