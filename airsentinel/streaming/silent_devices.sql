-- Gaps of more than 24 hours between two messages of a device, and those that last at the end.
WITH texts AS (SELECT *, try(decode(value)) AS t FROM raw_messages),
decoded AS (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) THEN t END AS j FROM texts),
seen AS (SELECT concat_ws('-', coalesce(json_extract_string(j, '$.stateCode'), 'null'), coalesce(json_extract_string(j, '$.countyCode'), 'null'), coalesce(json_extract_string(j, '$.siteNum'), 'null'), coalesce(json_extract_string(j, '$.parameterCode'), 'null'), coalesce(json_extract_string(j, '$.poc'), 'null')) AS device_id, timestamp FROM decoded WHERE j IS NOT NULL),
steps AS (SELECT device_id, timestamp AS last_seen, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS back_at FROM seen)
SELECT device_id, last_seen, back_at FROM steps
WHERE coalesce(back_at, (SELECT max(timestamp) FROM raw_messages)) - last_seen > INTERVAL 24 HOURS
