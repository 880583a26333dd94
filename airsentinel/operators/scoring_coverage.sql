-- Distinct readings (device and time) of both topics, compared for each device and day.
WITH got AS (
  SELECT DISTINCT device_id, event_time FROM (
    SELECT concat_ws('-', coalesce(json_extract_string(j, '$.stateCode'), 'null'), coalesce(json_extract_string(j, '$.countyCode'), 'null'), coalesce(json_extract_string(j, '$.siteNum'), 'null'), coalesce(json_extract_string(j, '$.parameterCode'), 'null'), coalesce(json_extract_string(j, '$.poc'), 'null')) AS device_id, regexp_replace(json_extract_string(j, '$.sampleMeasurement'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS x,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.dateGMT') || ' ' || json_extract_string(j, '$.timeGMT'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(json_extract_string(j, '$.dateGMT') || ' ' || json_extract_string(j, '$.timeGMT'), '%Y-%m-%d %H:%M') END AS event_time
    FROM (SELECT CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) THEN t END AS j
          FROM (SELECT try(decode(value)) AS t FROM raw_messages))
    WHERE j IS NOT NULL)
  WHERE event_time IS NOT NULL AND isfinite(try_cast(x AS DOUBLE))
    AND regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
done AS (
  SELECT DISTINCT device_id, event_time FROM (
    SELECT concat_ws('-', coalesce(json_extract_string(j, '$.stateCode'), 'null'), coalesce(json_extract_string(j, '$.countyCode'), 'null'), coalesce(json_extract_string(j, '$.siteNum'), 'null'), coalesce(json_extract_string(j, '$.parameterCode'), 'null'), coalesce(json_extract_string(j, '$.poc'), 'null')) AS device_id, regexp_replace(json_extract_string(j, '$.sampleMeasurement'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS x,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.dateGMT') || ' ' || json_extract_string(j, '$.timeGMT'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(json_extract_string(j, '$.dateGMT') || ' ' || json_extract_string(j, '$.timeGMT'), '%Y-%m-%d %H:%M') END AS event_time
    FROM (SELECT CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) THEN t END AS j
          FROM (SELECT try(decode(value)) AS t FROM enriched_messages))
    WHERE j IS NOT NULL)
  WHERE event_time IS NOT NULL AND isfinite(try_cast(x AS DOUBLE))
    AND regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT coalesce(got.device_id, done.device_id) AS device_id,
       CAST(coalesce(got.event_time, done.event_time) AS DATE) AS day,
       count(got.event_time) AS received, count(done.event_time) AS scored,
       count(*) FILTER (WHERE done.event_time IS NULL) AS missing,
       count(*) FILTER (WHERE got.event_time IS NULL) AS unexpected
FROM got FULL JOIN done ON got.device_id = done.device_id AND got.event_time = done.event_time
GROUP BY ALL
