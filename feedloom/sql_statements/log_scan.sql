SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM person_log
