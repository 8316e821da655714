"""Delivery quality metrics for at-least-once streams."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tritally.functions.calendar import SECONDS_PER_HOUR, utc_date
from tritally.functions.numeric import wide_product
from tritally.operators.aggregation import join_summaries

MICROS_PER_SECOND = 10**6
PORT_DATE_KEYS = ["port", "received_date"]


def audit_deliveries(
    items: DataFrame, max_delay_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Audit ``(record_id, port, item, sent_at, received_at)`` per port and UTC day of receipt.

    Counts the distinct ``records``, their ``redeliveries``, and the records with a null ``item``,
    a null ``sent_at``, or a delay above ``max_delay_seconds``. ``longest_gap_seconds`` is the
    longest gap between arrivals that ended on that day, and ``f2_inflation`` is the factor by
    which redeliveries raise the second moment of that day's items. Rows with the same
    ``record_id`` must be exact duplicates.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    flags = {
        "unreadable_records": F.col("item").isNull(),
        "undated_records": F.col("sent_at").isNull(),
        "late_records": delay_micros > max_delay_seconds * MICROS_PER_SECOND,
    }
    item_counts = (
        items.withColumns(flags | {"received_date": utc_date(F.col("received_at"))})
        .groupBy("record_id", *PORT_DATE_KEYS, "item", *flags)
        .count()
        .groupBy(*PORT_DATE_KEYS, "item")
        .agg(
            F.count("*").alias("records"),
            F.sum("count").alias("rows"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )
    delivered_f2, deduplicated_f2 = (
        F.sum(F.when(F.col("item").isNotNull(), wide_product(count, count))).cast(
            "double"
        )
        for count in (F.col("rows"), F.col("records"))
    )
    daily_metrics = item_counts.groupBy(*PORT_DATE_KEYS).agg(
        F.sum("records").alias("records"),
        F.expr("sum(rows - records) AS redeliveries"),
        *(F.sum(flag).alias(flag) for flag in flags),
        (delivered_f2 / deduplicated_f2).alias("f2_inflation"),
    )
    audit = join_summaries([daily_metrics, _compute_max_gaps(items)], PORT_DATE_KEYS)
    return audit.select(
        *daily_metrics.columns[:-1], "longest_gap_seconds", "f2_inflation"
    )


def _compute_max_gaps(items: DataFrame) -> DataFrame:
    """Compute the longest gap between arrivals per port and UTC day.

    Gaps are computed within and then between minutes, so no window partition holds a whole stream.
    """
    received_micros = F.unix_micros("received_at")
    minute_stats = (
        items.select("port", received_micros.alias("moment"))
        .distinct()
        .withColumn(
            "minute", F.expr(f"moment - pmod(moment, {60 * MICROS_PER_SECOND})")
        )
        .withColumn(
            "previous",
            F.lag("moment").over(_ordered_window("moment", "port", "minute")),
        )
        .groupBy("port", "minute")
        .agg(
            *map(
                F.expr,
                ("min(moment) first", "max(moment) last", "max(moment - previous) gap"),
            )
        )
    )
    cross_minute_gap = F.col("first") - F.lag("last").over(
        _ordered_window("minute", "port")
    )
    return (
        minute_stats.withColumn("gap", F.greatest("gap", cross_minute_gap))
        .groupBy("port", utc_date(F.timestamp_micros("minute")).alias("received_date"))
        .agg((F.max("gap") / MICROS_PER_SECOND).alias("longest_gap_seconds"))
    )


def _ordered_window(order_col: str, *partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(order_col)
