"""DataFrame-to-DataFrame operators: deduplication, statistics, keyed merges, checks and paging."""
