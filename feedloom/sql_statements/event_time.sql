SELECT "partition", "offset", decode(value) AS json_value, "timestamp" AS event_time FROM person_log
