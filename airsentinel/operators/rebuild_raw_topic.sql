-- First copy of each readable message with its device's key and partition, and its place there.
WITH texts AS (SELECT *, try(decode(value)) AS t FROM raw_messages),
decoded AS (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) THEN t END AS j FROM texts),
firsts AS (
  SELECT topic, "partition", "offset", timestamp, concat_ws('-', coalesce(json_extract_string(j, '$.stateCode'), 'null'), coalesce(json_extract_string(j, '$.countyCode'), 'null'), coalesce(json_extract_string(j, '$.siteNum'), 'null'), coalesce(json_extract_string(j, '$.parameterCode'), 'null'), coalesce(json_extract_string(j, '$.poc'), 'null')) AS new_key
  FROM decoded WHERE j IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY timestamp, topic, "partition", "offset") = 1
),
units AS (
  SELECT *, flatten(list_transform(string_split(new_key, ''), lambda ch:
           CASE WHEN unicode(ch) >= 65536
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) % 1024)]
                ELSE [unicode(ch)] END)) AS u
  FROM firsts
),
hashed AS (
  SELECT *, list_reduce(list_prepend(0::BIGINT, list_transform(u, lambda x: x::BIGINT)),
                        lambda a, b: (a * 31 + b) % 4294967296) AS h
  FROM units
),
placed AS (SELECT *, CAST(abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10 AS INTEGER) AS new_partition FROM hashed)
SELECT topic, "partition", "offset", new_key, new_partition,
       row_number() OVER (PARTITION BY new_partition ORDER BY timestamp, topic, "partition", "offset") - 1 AS new_offset
FROM placed
