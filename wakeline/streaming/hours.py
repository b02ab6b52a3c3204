"""Tables partitioned by hour, so that a micro-batch reads and writes only the affected partitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from wakeline.functions.times import HOUR, time_bucket, utc_day
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import MergeOnReadTable, PartitionedTable

VESSEL_HOUR = ["mmsi", "hour"]


def hourly_table(
    spark: SparkSession, path: str, schema: str, day: str = "day"
) -> PartitionedTable:
    """Return a table partitioned by day and then by ``hour`` (hours since the epoch)."""
    return PartitionedTable(
        spark, path, f"{schema}, {day} date, hour bigint", (day, "hour")
    )


def with_hour(rows: DataFrame, time: Column | str, day: str = "day") -> DataFrame:
    """Add the two partition columns of an ``hourly_table``."""
    return rows.withColumns({day: utc_day(time), "hour": time_bucket(time, HOUR)})


def hour_start() -> Column:
    """Return the start timestamp of a row's ``hour``."""
    return timestamp_seconds(col("hour") * HOUR)


def read_hours(
    table: PartitionedTable, rows: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Read the hourly partitions that overlap any row's time range from ``start`` to ``end``, inclusive."""
    hours = rows.select(
        explode(sequence(time_bucket(start, HOUR), time_bucket(end, HOUR))).alias(
            "hour"
        )
    )
    return table.read(
        table.partitions_of(with_hour(hours, hour_start(), table.partition_by[0]))
    )


class VesselHourIndex:
    """Index of the hours in which each vessel has fixes, used to find adjacent fixes across gaps of any length.

    The index is hierarchical, with periods of 32, 32 ** 2 and 32 ** 3 hours under a root that covers all time. Each
    period's partition stores a vessel's first and last hour per sub-period. An hour's four ancestor partitions are
    therefore enough to find the previous and next hour with fixes, and their size does not grow with the history.
    """

    _FAN_OUT = 32
    _LEVELS = 4

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def merge_hour_ranges(rows: DataFrame) -> DataFrame:
            grouped = rows.groupBy("mmsi", "period", "part")
            return grouped.agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )

        schema = "mmsi bigint, part bigint, first bigint, last bigint, period string"
        self._table = MergeOnReadTable(
            spark, f"{folder}/vessel_hours", schema, ("period",), merge_hour_ranges
        )

    def note(self, fixes: DataFrame) -> None:
        """Add the vessel hours of ``fixes`` to the index."""
        self._table.append(self._entries(fixes))

    def around(self, fixes: DataFrame, step: int) -> DataFrame:
        """Return the ``mmsi`` and ``hour`` of already indexed fixes and their neighbours, with an ``affected`` flag.

        A fix affects its own hour, and the vessel's next (``step=1``) or previous (``step=-1``) hour with fixes.
        """
        updated_hours = (
            fixes.select(*VESSEL_HOUR).distinct().withColumn("touched", lit(True))
        )
        vessel_window = Window.partitionBy("mmsi").orderBy("hour")
        return materialize(
            self._table.read(self._table.partitions_of(self._entries(fixes)))
            .join(updated_hours.select("mmsi"), "mmsi", "left_semi")
            .select("mmsi", explode(array("first", "last")).alias("hour"))
            .distinct()
            .join(updated_hours, VESSEL_HOUR, "left")
            .withColumn(
                "affected", col("touched") | lag("touched", step).over(vessel_window)
            )
            .withColumn("adjoining", lag("touched", -step).over(vessel_window))
            .filter("affected OR adjoining")
        )

    def _entries(self, fixes: DataFrame) -> DataFrame:
        parts = [
            floor(col("hour") / self._FAN_OUT**level) for level in range(self._LEVELS)
        ]
        periods = [
            *(
                concat_ws("_", lit(level), part)
                for level, part in enumerate(parts[1:], 1)
            ),
            lit("all"),
        ]
        levels = array(
            *(
                struct(a.alias("period"), b.alias("part"))
                for a, b in zip(periods, parts, strict=True)
            )
        )
        hours = (
            fixes.select(*VESSEL_HOUR)
            .distinct()
            .withColumns(dict.fromkeys(("first", "last"), col("hour")))
        )
        return self._table.fold(hours.select("*", inline(levels)))
