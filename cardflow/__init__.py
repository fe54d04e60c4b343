"""cardflow: a Spark-native engine for card-transaction ingestion and analytics.

Requests land as raw JSON, become validated and numbered transactions, travel
as create messages on a topic, are archived in bounded batch files and are
rolled up into daily aggregates that stay right when data arrives late or
twice.  Operational tables are loaded under declared types, checks and keys,
and the stored objects of the bucket can be queried for retention, storage
tier, version history and access audit.

Everything is expressed with DataFrame, SQL and Structured Streaming APIs so
that Catalyst plans the work and it scales out with the cluster.
"""
