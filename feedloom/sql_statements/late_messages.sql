SELECT "partition", "offset", "timestamp", epoch_us(ahead) - epoch_us("timestamp") AS behind_us
FROM (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM person_log
) AS t
WHERE "timestamp" < ahead
