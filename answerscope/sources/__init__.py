"""Readers and writers at the edges of the jobs.

Input tables (Parquet), the question/answer CSV export, plain-text corpora and
ranked word files, topic records as file or Kafka streams, JSON message
publishing, and the versioned Parquet table behind the result table.
"""
