SELECT "partition", "offset", decode(value) AS json_value FROM person_log
