-- The last-value stand-in model per device in seq order.
WITH inputs AS (
  SELECT *, concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id,
         CASE WHEN regexp_full_match(date_gmt || ' ' || time_gmt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') END AS event_time,
         CASE WHEN regexp_full_match(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS measurement
  FROM readings
),
valid AS (SELECT * FROM inputs WHERE event_time IS NOT NULL AND measurement IS NOT NULL),
ordered AS (
  SELECT seq, device_id, measurement,
         row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS t,
         lag(measurement, 1) OVER (PARTITION BY device_id ORDER BY seq) AS x1,
         lag(measurement, 2) OVER (PARTITION BY device_id ORDER BY seq) AS x2
  FROM valid
)
SELECT seq, device_id, measurement,
       CASE WHEN t = 0 THEN 0.0 ELSE x1 END AS prediction,
       CASE WHEN t < 2 THEN 0.0 ELSE abs(x2 - x1) END AS error,
       CASE WHEN t < 2 THEN 0.0 ELSE least(1.0, abs(measurement - x1) / 0.1) END AS anomaly,
       measurement AS prediction_next
FROM ordered
