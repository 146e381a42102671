SELECT event_time::DATE AS event_date, count(*) AS n_events, sum(copies - 1)::BIGINT AS n_repeats,
  count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 3600) AS n_over_hour,
  count(*) FILTER (delay > 86400) AS n_over_day,
  count(*) FILTER (received_at::DATE > event_time::DATE) AS n_after_midnight, max(delay) AS max_delay_secs
FROM (
  SELECT event_id, event_time, received_at, count(*) AS copies,
    (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
  FROM session_feed GROUP BY event_id, event_time, received_at
)
GROUP BY event_date
