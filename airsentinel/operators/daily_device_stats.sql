-- Per device and GMT day: count, min, max, mean of valid measurements.
WITH inputs AS (
  SELECT *, concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id,
         CASE WHEN regexp_full_match(date_gmt || ' ' || time_gmt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') END AS event_time,
         CASE WHEN regexp_full_match(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS measurement
  FROM readings
),
valid AS (SELECT * FROM inputs WHERE event_time IS NOT NULL AND measurement IS NOT NULL)
SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS readings,
       min(measurement) AS min_value, max(measurement) AS max_value, avg(measurement) AS mean_value
FROM valid GROUP BY ALL
