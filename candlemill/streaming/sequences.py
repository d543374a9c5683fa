"""State for streams whose output depends on each point and its predecessor, regardless of the gap between them.

A new point invalidates the output from its timestamp to the end of its day and, through that day's last
point, the output of the series' next day with data. For an in-order feed, only the new points are affected.
The only earlier history they need is the preceding point, which is read from the same day or from a small
table holding each day's last point.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlemill.functions.sql import over
from candlemill.functions.times import DAY
from candlemill.jobs.writes import upsert_latest
from candlemill.operators.history import with_date
from candlemill.operators.merge import latest_per_key
from candlemill.schemas import DAY_ENDS, TableSpec
from candlemill.session import cached, checkpoint, run_concurrently, spread
from candlemill.sources.partitions import Partitions
from candlemill.sources.store import Store
from candlemill.sources.table import Table


@dataclass(frozen=True)
class Restatement:
    """The scope of a recomputation: the affected `days` per series, hourly `partitions` and required input `points`.

    Each day is recomputed from its `since` timestamp, so output is joined to one row per series and day, not every point.
    """

    days: DataFrame
    partitions: Partitions
    points: DataFrame

    def applied(self, output_table: Table, recomputed: DataFrame) -> DataFrame:
        """Return the new contents of `partitions`: `recomputed` rows in the restated ranges, existing rows elsewhere."""
        time_col = output_table.spec.dated_by
        ranges = self.days.toDF(*(f"due_{name}" for name in self.days.columns))
        key_conditions = [
            f"{name} = due_{name}" for name in self.days.columns if name != "since"
        ]
        is_restated = expr(" AND ".join([*key_conditions, f"{time_col} >= due_since"]))
        unchanged = with_date(output_table.read(self.partitions), time_col).join(
            ranges, is_restated, "left_anti"
        )
        restated = with_date(
            recomputed.select(*output_table.spec.columns), time_col
        ).join(ranges, is_restated, "left_semi")
        return unchanged.unionByName(restated).drop("date")


def upsert_points(
    store: Store, spec: TableSpec, points: DataFrame, order_by: str
) -> Restatement:
    """Upsert `points` into their table and return the scope to recompute. `order_by` must start with the time column."""
    points_table = store.table(spec)
    day_ends_table = store.table(DAY_ENDS[spec])
    *series_keys, time_col = spec.key
    day_keys = [*series_keys, "date"]
    with cached(
        with_date(points, time_col).select(*day_ends_table.spec.columns)
    ) as batch_df:
        _write_points(points_table, day_ends_table, batch_df, order_by)
        updated_days = batch_df.groupBy(*day_keys).agg(
            F.min(time_col).alias("first_new")
        )
        follows_updated_day = f"lag(first_new) {over(series_keys, 'date')} IS NOT NULL"
        flagged_day_ends = (
            day_ends_table.read()
            .join(updated_days, day_keys, "left")
            .selectExpr(
                *day_ends_table.spec.columns,
                f"IF({follows_updated_day}, timestamp_seconds(unix_date(date) * {DAY}L), first_new) AS due_from",
                f"lead(first_new) {over(series_keys, 'date')} IS NOT NULL AS leads_in",
            )
        )
        required_day_ends = checkpoint(
            flagged_day_ends.filter("due_from IS NOT NULL OR leads_in")
        )

    restated_days = required_day_ends.filter("due_from IS NOT NULL").select(
        *day_keys, "due_from"
    )
    dates = {partition.day for partition in day_ends_table.partitions_of(restated_days)}
    candidate_points = points_table.scan(
        {partition for partition in points_table.partitions() if partition.day in dates}
    )
    # A day's points before `due_from` share a null `slot`, so deduplication keeps only the latest of them.
    keyed_points = candidate_points.join(restated_days, day_keys).unionByName(
        required_day_ends.drop("leads_in")
    )
    keyed_points = keyed_points.selectExpr(
        *day_ends_table.spec.columns,
        f"IF({time_col} >= due_from, {time_col}, NULL) AS slot",
    )
    # Repartition first: the aggregate sorts its input, and a join converted to a broadcast can skew it into one task.
    input_points = checkpoint(
        latest_per_key(spread(keyed_points, day_keys), [*day_keys, "slot"], order_by)
    )
    hourly_partitions = points_table.partitions_of(
        input_points.filter("slot IS NOT NULL")
    )
    return Restatement(
        restated_days.withColumnRenamed("due_from", "since"),
        hourly_partitions,
        input_points.drop("slot"),
    )


def _write_points(
    points_table: Table, day_ends_table: Table, batch_df: DataFrame, order_by: str
) -> None:
    """Upsert the batch into the points and day-end tables.

    Both upserts sort the batch, which may be an entire backlog, so rows are counted first to size the tasks.
    """
    batch_counts = points_table.sizes_of(batch_df)
    total_counts = Counter(batch_counts) + Counter(
        points_table.rows_by_partition(points_table.stored(batch_counts))
    )
    run_concurrently(
        points_table.spark,
        lambda: upsert_latest(points_table, batch_df, order_by, total_counts or None),
        lambda: upsert_latest(
            day_ends_table, points_table.share_out(batch_df, batch_counts), order_by
        ),
    )
