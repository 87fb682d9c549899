"""Sources and sinks: the message topic, the keyed store and the relational table over JDBC."""
