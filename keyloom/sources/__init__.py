"""Sources and sinks: file-backed topics, Kafka topics and keyed tables."""
