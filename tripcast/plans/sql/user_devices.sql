SELECT split, u.id, p.device_type AS primary_device, coalesce(p.secs, 0) AS primary_secs,
  s.device_type AS secondary_device, coalesce(s.secs, 0) AS secondary_secs
FROM $stacked_users AS u
LEFT JOIN $ranked_devices AS p ON p.id = u.id AND p.place = 1
LEFT JOIN $ranked_devices AS s ON s.id = u.id AND s.place = 2
