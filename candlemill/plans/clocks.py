"""Run timestamps for the named queries, fixed so that results are reproducible."""

from datetime import UTC, datetime

# Time of the last load in the stored tables, used as the current time for reads and alerts.
READ_CLOCK = datetime(2024, 3, 13, 14, 30, tzinfo=UTC)
# Time of the next nightly cleanup.
CLEANUP_CLOCK = datetime(2024, 3, 14, 2, 0, tzinfo=UTC)
# Times of the load of pending vendor rows, the later revision job and the nightly maintenance that follows.
LOAD_CLOCK = datetime(2024, 3, 16, 0, 0, tzinfo=UTC)
REVISION_CLOCK = datetime(2024, 3, 16, 1, 0, tzinfo=UTC)
UPKEEP_CLOCK = datetime(2024, 3, 16, 2, 0, tzinfo=UTC)
# Far-future sentinel: a run at this time processes all remaining data.
END_OF_TIME = datetime(9999, 12, 31, 23, 59, tzinfo=UTC)
# Train/test split: models are trained on bars before this time and evaluated on the rest.
TRAINING_END = datetime(2024, 3, 6, 0, 0, tzinfo=UTC)
