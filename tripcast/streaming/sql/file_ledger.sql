SELECT file_name, count(*) AS n_lines, count(*) - count(status) AS n_skipped,
  count(*) FILTER (status <> 'ok') AS n_rejected, count(*) FILTER (status = 'ok') AS n_loaded,
  coalesce(sum(secs_elapsed), 0) AS total_secs
FROM session_csv_lines LEFT JOIN $csv_scan_sessions USING (line_id) GROUP BY file_name
