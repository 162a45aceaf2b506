"""Incremental maintenance of the bars table: delivery-by-delivery merges,
a Structured Streaming ingest and incremental scoring of new bars."""
