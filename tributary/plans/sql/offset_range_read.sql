SELECT DISTINCT ON (partition, "offset") key, value, topic, partition, "offset", "timestamp" FROM edit_events
