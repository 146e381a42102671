SELECT DISTINCT event_id, event_time::DATE AS event_date, * EXCLUDE (event_id) FROM session_feed
