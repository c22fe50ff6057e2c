-- Share of each register's payments in each hour of the week.
WITH c AS (
  SELECT register_id, (isodow(timezone('UTC', datetime)) - 1) * 24 + hour(timezone('UTC', datetime)) AS h
  FROM cashless WHERE register_id IS NOT NULL AND datetime IS NOT NULL
), r AS (SELECT register_id, count(*) AS n FROM c GROUP BY register_id)
SELECT r.register_id, CAST(w.h AS INTEGER) AS hour_of_week, count(c.h) AS log_count, count(c.h) / any_value(r.n) AS share
FROM r CROSS JOIN range(168) AS w(h) LEFT JOIN c ON c.register_id = r.register_id AND c.h = w.h
GROUP BY r.register_id, w.h
