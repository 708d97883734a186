SELECT "partition", "offset", first_partition, first_offset
FROM (
  SELECT "partition", "offset",
         first_value("partition") OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset,
         row_number() OVER w AS copy_number
  FROM person_log
  WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY value ORDER BY "partition", "offset")
) AS t
WHERE copy_number > 1
