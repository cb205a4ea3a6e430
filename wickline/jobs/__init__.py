"""Batch jobs that write data: backfills, candle table maintenance, migration and redelivery."""
