"""Maintain known business events and join them to the metrics they affected.

Events are matched by calendar month; within a month, the highest ID is the latest. A board's
events are aggregated to one row per month before the join to its series, which avoids skew from
boards with many series or many events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    max_by,
    row_number,
    sort_array,
    struct,
)

from tidegauge.functions.dates import (
    month_start,
    calendar_months_between,
    parse_month_prefix,
)
from tidegauge.functions.numbers import subtract_with_tolerance
from tidegauge.functions.text import trim_to_null
from tidegauge.functions.verdicts import change_tone, is_breach
from tidegauge.operators.joins import asof_join
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.operators.timeline import Timeline

EVENT_COLUMNS = ("event_id", "board_id", "event_month", "label", "is_rebase")

# An event explains breaches in its own month and in this many following months.
EVENT_IMPACT_MONTHS = 3
MONTHS_BEFORE_EVENT = 12


def normalize_events(events: DataFrame) -> DataFrame:
    """Truncate ``event_month`` to the month start and default a null ``is_rebase`` to false."""
    normalized_cols = {
        "event_month": month_start("event_month"),
        "is_rebase": expr("is_rebase <=> true"),
    }
    return events.withColumns(normalized_cols).select(*EVENT_COLUMNS)


def get_latest_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each event, with ``_deleted`` flagging removals.

    An addition is valid if it has a parseable month and a non-blank label.
    """
    parsed_edits = edits.withColumns(
        {
            "event_month": parse_month_prefix("month_text"),
            "label": trim_to_null("label"),
            "is_rebase": expr("is_rebase <=> true"),
            "_deleted": expr("action = 'remove'"),
        }
    )
    edit_struct = struct(
        "edit_id", "board_id", "event_month", "label", "is_rebase", "_deleted"
    )
    return (
        parsed_edits.filter(
            "_deleted OR action = 'add' AND event_month IS NOT NULL AND label IS NOT NULL"
        )
        .groupBy("event_id")
        .agg(F.max(edit_struct).alias("edit"))
        .select("event_id", "edit.*")
    )


def apply_edits(events: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the events as upserts and deletes, in ``edit_id`` order."""
    latest_edits = get_latest_valid_edits(edits)
    unchanged = normalize_events(events).join(latest_edits, "event_id", "left_anti")
    return unchanged.unionByName(
        latest_edits.filter("NOT _deleted").select(*EVENT_COLUMNS)
    )


def with_series_event(
    points: DataFrame,
    series: DataFrame,
    events: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the latest event of each point's board, as in ``with_latest_event``."""
    return with_latest_event(
        points,
        SERIES_TIMELINE,
        _expand_to_series(_aggregate_monthly_events(events), series),
        num_partitions,
    )


def with_company_event(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the latest company-level event (null ``board_id``) as of each month."""
    monthly_events = _aggregate_monthly_events(events.filter("board_id IS NULL"))
    return with_latest_event(df, Timeline(period="month"), monthly_events)


def with_company_markers(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``marker_ids``: the month's sorted, comma-separated company-level event IDs, or null."""
    event_ids = array_join(
        sort_array(collect_list("event_id")).cast("array<string>"), ","
    )
    company_events = normalize_events(
        events.filter("board_id IS NULL")
    ).withColumnRenamed("event_month", "month")
    return df.join(
        company_events.groupBy("month").agg(event_ids.alias("marker_ids")),
        "month",
        "left",
    )


def with_latest_event(
    points: DataFrame,
    timeline: Timeline,
    monthly_events: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the latest event as of each point, or nulls if there is none.

    The added columns are ``event_id``, ``event_label``, ``event_month``, ``months_since`` and
    ``events_in_month``, the number of events in that event's month.
    """
    event_struct = struct("event_id", "event_label", "event_month", "events_in_month")
    event_lookup = monthly_events.select(
        *timeline.keys,
        col("event_month").alias(timeline.period),
        event_struct.alias("_event"),
    )
    return (
        asof_join(points, event_lookup, timeline, "_event", num_partitions)
        .select("*", "_event.*")
        .withColumn(
            "months_since", calendar_months_between("event_month", timeline.period)
        )
        .drop("_event")
    )


def with_explained(banded_points: DataFrame) -> DataFrame:
    """Add ``explained``: whether the point is a breach within its latest event's impact window."""
    is_recent = expr(f"(months_since <= {EVENT_IMPACT_MONTHS}) <=> true")
    return banded_points.withColumn("explained", is_breach("signal") & is_recent)


def with_epoch(
    points: DataFrame,
    series: DataFrame,
    events: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``epoch_start``: the month of the board's latest rebase event, null before the first."""
    rebase_events = _expand_to_series(
        _aggregate_monthly_events(events.filter("is_rebase")), series
    )
    epoch_starts = rebase_events.selectExpr(
        "series_id", "event_month AS period_start", "event_month AS epoch_start"
    )
    return asof_join(
        points, epoch_starts, SERIES_TIMELINE, "epoch_start", num_partitions
    )


def build_chart_markers(
    visible_points: DataFrame, series: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each series' events in months that have a visible point, numbered by ``place``.

    The points must already include their latest event. Events are ranked once per board and
    month, then offset by the series' event count in earlier months, to avoid sorting events per
    series.
    """
    join_keys = ["series_id", "event_month"]
    month_window = Window.partitionBy("board_id", "event_month").orderBy("event_id")
    ranked_events = normalize_events(events).withColumn(
        "place_in_month", row_number().over(month_window)
    )
    running_count = F.sum("events_in_month").over(
        Timeline(SERIES_TIMELINE.keys, "event_month").so_far()
    )
    return (
        visible_points.filter("months_since = 0")
        .groupBy(*join_keys, "events_in_month")
        .agg(F.min("period_start").alias("marker_period"))
        .withColumn("earlier_events", running_count - col("events_in_month"))
        .join(_expand_to_series(ranked_events, series), join_keys)
        .selectExpr(
            "series_id",
            "event_id",
            "event_month",
            "label",
            "marker_period",
            "int(earlier_events + place_in_month) AS place",
        )
    )


def compute_event_impact(
    points: DataFrame, series: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare the impact-window mean with the pre-event mean, per event and series of its board.

    Means are computed once per event month and shared by all events in that month.
    """
    event_months = _expand_to_series(
        _aggregate_monthly_events(events), series, "direction"
    )
    non_null_points = points.filter("value IS NOT NULL").selectExpr(
        "series_id AS point_series", "period_start", "value"
    )
    join_condition = expr(f"""point_series = series_id
            AND period_start >= add_months(event_month, -{MONTHS_BEFORE_EVENT})
            AND period_start < add_months(event_month, {EVENT_IMPACT_MONTHS + 1})""")
    conditions = {
        "before": "period_start < event_month",
        "after": "period_start >= event_month",
    }
    counts = [expr(f"count({name}) AS {name}_periods") for name in conditions]
    # If all values are equal, use that value to avoid floating-point error from summation.
    means = [
        expr(
            f"IF(min({name}) = max({name}), min({name}), avg({name})) AS {name}_average"
        )
        for name in conditions
    ]
    return (
        event_months.join(non_null_points, join_condition, "left")
        .withColumns(
            {
                name: expr(f"IF({condition}, value, NULL)")
                for name, condition in conditions.items()
            }
        )
        .groupBy("series_id", "board_id", "direction", "event_month")
        .agg(*counts, *means)
        .join(normalize_events(events), ["board_id", "event_month"])
        .withColumn(
            "change", subtract_with_tolerance("after_average", "before_average")
        )
        .select(
            "event_id",
            "series_id",
            "before_periods",
            "after_periods",
            "before_average",
            "after_average",
            "change",
            change_tone("change", "direction").alias("tone"),
        )
    )


def _aggregate_monthly_events(events: DataFrame) -> DataFrame:
    return (
        normalize_events(events)
        .groupBy("board_id", "event_month")
        .agg(
            F.max("event_id").alias("event_id"),
            max_by("label", "event_id").alias("event_label"),
            count("*").alias("events_in_month"),
        )
    )


def _expand_to_series(
    board_rows: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Replicate a board's rows for each of its series to avoid joining points on ``board_id``."""
    return series.select("series_id", "board_id", *columns).join(board_rows, "board_id")
