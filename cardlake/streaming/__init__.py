"""The transaction feed: producing keyed messages from the table and consuming
the topic into running statistics, alerts and hourly summaries with Structured
Streaming."""
