-- One row per log_id; rows sharing a log_id are identical copies.
SELECT DISTINCT log_id, datetime, register_id, msisdn, amount FROM cashless
