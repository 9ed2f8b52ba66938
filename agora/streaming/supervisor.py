"""Run several streams at once, and stop all of them when one fails."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

#: Seconds to wait for one query before looking at the next.
GLANCE = 0.2


def until_first_batch(query: StreamingQuery) -> None:
    """Wait until a query has finished a batch, so that others can read what it writes."""
    while not query.awaitTermination(GLANCE) and not query.recentProgress:
        pass


def run_together(source: StreamingQuery, others: list[StreamingQuery]) -> None:
    """Wait while ``source`` and the streams that read its output run side by side.

    If the source comes to its end or is stopped, the others finish what it has written and stop.
    If any stream fails, or one of the others is stopped, all stop; a failure is raised.
    """
    try:
        while not source.awaitTermination(GLANCE):
            if any(query.awaitTermination(GLANCE) for query in others):
                return
        for query in others:
            query.processAllAvailable()
    finally:
        for query in (source, *others):
            query.stop()
