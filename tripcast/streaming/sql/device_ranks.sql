WITH sessions AS (SELECT DISTINCT * FROM session_feed)
SELECT id AS user_id, device_type, place::INT AS place, secs FROM $ranked_devices WHERE place <= 2
