"""Weather-station and crop-yield analytics on Spark.

Loads raw station and yield files, validates and deduplicates them, merges them
into keyed tables, computes yearly per-station statistics with explicit handling
of the ``-9999`` missing marker, answers paginated lookups and publishes the
results, all with the DataFrame and Structured Streaming APIs.
"""

__all__ = ["schemas", "session"]
