"""Plans: the batch jobs that chain operators, sources and sinks, and the
per-report job functions that take a Spark session and the folder holding the
service's tables."""
