-- Runs of consecutive flagged rows per device.
WITH texts AS (SELECT *, try(decode(value)) AS t FROM enriched_messages),
decoded AS (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) THEN t END AS j FROM texts),
scored AS (
  SELECT "offset", "partition", topic, concat_ws('-', coalesce(json_extract_string(j, '$.stateCode'), 'null'), coalesce(json_extract_string(j, '$.countyCode'), 'null'), coalesce(json_extract_string(j, '$.siteNum'), 'null'), coalesce(json_extract_string(j, '$.parameterCode'), 'null'), coalesce(json_extract_string(j, '$.poc'), 'null')) AS device_id,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(j, '$.sampleMeasurement'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(regexp_replace(json_extract_string(j, '$.sampleMeasurement'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(json_extract_string(j, '$.sampleMeasurement'), '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS measurement,
         coalesce(try_cast(json_extract_string(j, '$.prediction') AS DOUBLE), 0.0) AS prediction, coalesce(try_cast(json_extract_string(j, '$.error') AS DOUBLE), 0.0) AS error,
         coalesce(try_cast(json_extract_string(j, '$.anomaly') AS DOUBLE), 0.0) AS anomaly, coalesce(try_cast(json_extract_string(j, '$.predictionNext') AS DOUBLE), 0.0) AS prediction_next
  FROM decoded
  WHERE j IS NOT NULL
),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "offset", "partition", topic) AS a FROM scored),
f AS (SELECT *, a - row_number() OVER (PARTITION BY device_id ORDER BY "offset", "partition", topic) AS run FROM n WHERE anomaly >= 0.7)
SELECT device_id, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS readings,
       max(anomaly) AS max_anomaly
FROM f GROUP BY device_id, run
