"""Sources and sinks: the service tables, dated snapshots, the cleaned layer,
database tables and the message topic."""
