"""Structured Streaming jobs that incrementally update a store's tables.

Market data can arrive days late and be revised afterwards, so a watermark would drop rows, while
aggregation state would grow without bound if there were none. These streams keep their state in
hourly partitioned tables instead. Each micro-batch is merged into that state, and only the affected
hours are recomputed with the batch operators. Every step is idempotent, so results do not depend on
arrival order, batch boundaries, replays or restarts.

`live` makes the opposite trade-off for mostly ordered feeds: it uses a watermark and sets late bars aside.
"""
