-- Groups of messages with byte-equal key and value, at their first copy.
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY key, value) AS copies,
         row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", topic, "partition", "offset") AS r
  FROM raw_messages WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset", try(decode(key)) AS key, copies FROM ranked WHERE copies >= 2 AND r = 1
