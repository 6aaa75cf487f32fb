"""Structured Streaming jobs: feed fan-out, serving upserts, distinct lists,
running counts and word counts.

Every query has its own checkpoint folder, so a restarted query resumes from
its saved offsets and state.  Stateless steps reuse the batch operators;
stateful ones use Spark's built-in deduplication and aggregation state (or
``applyInPandasWithState`` where the state is "the latest version of a job").
State is never expired by default, as the live lists must remember every
value; use the RocksDB state store provider for large key spaces.
"""
