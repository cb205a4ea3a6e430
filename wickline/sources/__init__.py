"""Input sources: Parquet tables, the Kafka feed, and recorded feeds replayed as streams."""
