WITH located AS (SELECT * FROM pings WHERE msisdn IS NOT NULL AND datetime IS NOT NULL AND cell_tower_id IS NOT NULL),
steps AS (
  SELECT *, lag(cell_tower_id) OVER w IS DISTINCT FROM cell_tower_id OR datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE AS starts
  FROM located WINDOW w AS (PARTITION BY msisdn ORDER BY datetime, cell_tower_id)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY msisdn ORDER BY datetime, cell_tower_id ROWS UNBOUNDED PRECEDING) AS stay FROM steps),
stays AS (SELECT msisdn, cell_tower_id, min(datetime) AS a, max(datetime) AS b FROM numbered GROUP BY msisdn, cell_tower_id, stay),
moments AS (
  SELECT DISTINCT cell_tower_id, a AS moment FROM stays
  UNION SELECT cell_tower_id, unnest(range(date_trunc('day', a) + INTERVAL 1 DAY, b + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM stays
),
present AS (
  SELECT m.cell_tower_id, m.moment, count(DISTINCT s.msisdn) AS n
  FROM moments m JOIN stays s ON s.cell_tower_id = m.cell_tower_id AND s.a <= m.moment AND s.b >= m.moment GROUP BY ALL
)
SELECT moment::DATE AS date, cell_tower_id, max(n) AS peak_msisdns, arg_min(moment, (-n, moment)) AS peak_time FROM present GROUP BY ALL
