-- Partition of each device: |Java String.hashCode| mod 10, the hash over UTF-16 code units.
WITH devices AS (SELECT concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id, count(*) AS rows FROM readings GROUP BY ALL),
units AS (
  SELECT device_id, rows,
         flatten(list_transform(string_split(device_id, ''), lambda ch:
           CASE WHEN unicode(ch) >= 65536
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) % 1024)]
                ELSE [unicode(ch)] END)) AS u
  FROM devices
),
hashed AS (
  SELECT device_id, rows,
         list_reduce(list_prepend(0::BIGINT, list_transform(u, lambda x: x::BIGINT)),
                     lambda a, b: (a * 31 + b) % 4294967296) AS h
  FROM units
)
SELECT device_id,
       CAST(abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10 AS INTEGER) AS "partition",
       rows
FROM hashed
