-- Registers listed under two or more distinct towers, with those towers ascending.
SELECT register_id,
       CAST(count(DISTINCT cell_tower_id) AS BIGINT) AS tower_count,
       list_sort(list(DISTINCT cell_tower_id) FILTER (WHERE cell_tower_id IS NOT NULL)) AS towers,
       CAST(count(*) AS BIGINT) AS row_count
FROM registers
GROUP BY register_id
HAVING count(DISTINCT cell_tower_id) >= 2
