"""Readers for the topic (Parquet or Kafka, batch or stream) and the stored tables."""
