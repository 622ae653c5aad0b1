-- First copy of each (key, value) of the JSON topic.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1
