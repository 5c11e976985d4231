"""Structured Streaming jobs over readings, export files and feed documents.

Every query keeps its progress in a checkpoint folder, and every sink is
exactly-once: the Parquet file sink commits through its own log, and
``foreachBatch`` writers put each batch in a new folder recorded in a batch
log, reading one recorded folder per batch id, so a batch replayed after a
restart counts once. No sink overwrites or removes earlier output.
"""
