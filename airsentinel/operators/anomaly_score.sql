-- |A - P| / |A| with A a reading's input pattern and P its device's previous pattern.
WITH inputs AS (
  SELECT *, concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id,
         CASE WHEN regexp_full_match(date_gmt || ' ' || time_gmt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') END AS event_time,
         CASE WHEN regexp_full_match(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)) THEN try_cast(regexp_replace(sample_measurement, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS measurement
  FROM readings
),
valid AS (SELECT * FROM inputs WHERE event_time IS NOT NULL AND measurement IS NOT NULL),
patterns AS (
  SELECT seq, device_id,
         list_concat(list_sort(list_transform(range(-15, 16), lambda k: CAST(((CAST(((dayofyear(event_time) - 1) * 124) // 366 AS INTEGER) + k) % 124 + 124) % 124 AS INTEGER))), list_transform(list_transform(range(CAST(floor((least(greatest(measurement, 0.0), 0.1) + 0.0005) / 0.001) AS INTEGER), CAST(floor((least(greatest(measurement, 0.0), 0.1) + 0.0005) / 0.001) AS INTEGER) + 51), lambda b: CAST(b AS INTEGER)), lambda b: CAST(b + 124 AS INTEGER))) AS a
  FROM valid
),
paired AS (
  SELECT seq, device_id, a, coalesce(lag(a) OVER (PARTITION BY device_id ORDER BY seq), []) AS p FROM patterns
)
SELECT seq, device_id,
       CASE WHEN len(a) = 0 THEN 0.0
            ELSE len(list_filter(a, lambda x: NOT list_contains(p, x))) / len(a) END AS anomaly_raw
FROM paired
