-- One row per ping_id; rows sharing a ping_id are identical copies.
SELECT DISTINCT ping_id, datetime, cell_tower_id, msisdn FROM pings
