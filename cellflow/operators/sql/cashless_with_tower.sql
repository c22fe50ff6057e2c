-- Payments with the tower of their register; identical dictionary pairs count once.
SELECT c.log_id, c.datetime, c.register_id, c.msisdn, c.amount, r.cell_tower_id
FROM cashless c
LEFT JOIN (SELECT DISTINCT register_id, cell_tower_id FROM registers) r
  ON c.register_id = r.register_id
