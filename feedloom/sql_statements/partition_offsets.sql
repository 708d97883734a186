SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, min("timestamp") AS min_time, max("timestamp") AS max_time
FROM person_log
GROUP BY topic, "partition"
