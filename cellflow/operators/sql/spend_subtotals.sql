WITH payments AS (SELECT DISTINCT * FROM cashless),
placed AS (SELECT p.*, r.cell_tower_id FROM payments p LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r USING (register_id))
SELECT 'total' AS level, NULL::BIGINT AS cell_tower_id, NULL::BIGINT AS register_id, count(*) AS log_count,
  sum(round(amount * 100)::BIGINT)::DOUBLE / 100 AS total_amount, count(DISTINCT msisdn) AS distinct_msisdns FROM payments
UNION ALL
SELECT 'register', NULL, register_id, count(*), sum(round(amount * 100)::BIGINT)::DOUBLE / 100, count(DISTINCT msisdn) FROM payments GROUP BY register_id
UNION ALL
SELECT 'tower', cell_tower_id, NULL, count(*), sum(round(amount * 100)::BIGINT)::DOUBLE / 100, count(DISTINCT msisdn) FROM placed GROUP BY cell_tower_id
