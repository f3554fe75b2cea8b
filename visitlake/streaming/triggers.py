"""Running a streaming query to completion, or for a bounded number of loads."""

from __future__ import annotations

# A trigger that fires at the start and then not again.
ONE_BATCH = "36500 days"


def run_available(writer, max_batches: int | None = None, poll_seconds: float = 0.2) -> None:
    """Process what is available and stop.

    Without ``max_batches`` the query runs one ``availableNow`` trigger, which
    takes every file present at start (split into batches by the source's
    limits) and ends. With ``max_batches`` it takes at most that many batches,
    fewer if the source has nothing more; the rest waits for the next run.
    Progress is in the checkpoint either way.
    """
    if not max_batches:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    for _ in range(max_batches):
        query = writer.trigger(processingTime=ONE_BATCH).start()
        try:
            while query.status["message"] != "Waiting for next trigger" and not query.awaitTermination(poll_seconds):
                pass
            if query.exception() is not None:
                raise query.exception()
            progress = query.lastProgress
        finally:
            query.stop()
        if progress is None or all(s.startOffset == s.endOffset for s in progress.sources):
            return
