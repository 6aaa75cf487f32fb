"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint.  ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"processingTime": "1 second"}``);
    the default processes what is available and stops."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w.start()


def finish(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries started with ``availableNow`` and re-raise failures."""
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_s)
        err = q.exception()
        if err is not None:
            raise err
