"""The series dimension as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from reelmart.functions.text import parse_numeric_text
from reelmart.operators.ranking import get_latest_records
from reelmart.sources.incremental import IncrementalTable
from reelmart.updates.deliveries import INITIAL_LABEL
from reelmart.warehouse.dimensions import is_series

# Snapshot date of the full catalog export.
EXPORT_DATE = date(2025, 12, 31)

_TRACKED_STRING_COLUMNS = ("primary_title", "original_title", "genres")
_TRACKED_INT_COLUMNS = ("start_year", "end_year", "runtime_minutes")
_TRACKED_SCHEMA = ", ".join(
    [f"{name} string" for name in _TRACKED_STRING_COLUMNS]
    + [f"{name} int" for name in _TRACKED_INT_COLUMNS]
)
_DAILY_STATE_KEY = ["sk_title", "dump_date"]


def _to_daily_states(titles: DataFrame, is_present: Column) -> DataFrame:
    """Convert title rows to daily states, with ``tracked`` null unless ``is_present`` is true."""
    numeric_columns = [
        parse_numeric_text(name).alias(name) for name in _TRACKED_INT_COLUMNS
    ]
    tracked = when(is_present, struct(*_TRACKED_STRING_COLUMNS, *numeric_columns))
    return titles.select(
        col("tconst").alias("sk_title"),
        "dump_date",
        "update_id",
        tracked.alias("tracked"),
    )


def _build_validity_periods(states: DataFrame) -> DataFrame:
    """Collapse each title's consecutive identical states, including nulls, into validity periods.

    A title has at most one state per day, which bounds the window partition size.
    """
    window_clause = "OVER (PARTITION BY sk_title ORDER BY dump_date)"
    is_change = f"lag(dump_date) {window_clause} IS NULL OR NOT tracked <=> lag(tracked) {window_clause}"
    changes = states.withColumn("is_change", expr(is_change)).filter("is_change")
    return changes.selectExpr(
        "sk_title",
        f"int(count(tracked) {window_clause}) AS version_no",
        "tracked",
        "dump_date AS valid_from",
        f"lead(dump_date) {window_clause} AS valid_to",
    )


class TitleHistory:
    """Persisted version history of every series, and the daily states it is derived from.

    An unchanged state can become a change when a late-arriving row is dated just before it. All
    states are therefore retained, and each batch recomputes the versions of the titles it contains.
    """

    def __init__(
        self, spark: SparkSession, root: str, export_date: date = EXPORT_DATE
    ) -> None:
        self._export_date = export_date
        self.states = IncrementalTable(
            spark,
            f"{root}/states",
            f"sk_title string, dump_date date, update_id bigint, tracked struct<{_TRACKED_SCHEMA}>",
        )
        self.periods = IncrementalTable(
            spark,
            f"{root}/history",
            f"sk_title string, version_no int, tracked struct<{_TRACKED_SCHEMA}>, valid_from date, "
            "valid_to date",
            ["sk_title"],
        )

    def start(self, title_basics: DataFrame) -> None:
        """Load the initial version of every series from the full export, if not already loaded."""
        initial_series = title_basics.filter(is_series()).withColumns(
            {"dump_date": lit(self._export_date), "update_id": lit(0).cast("bigint")}
        )
        states = _to_daily_states(initial_series, lit(True))
        self.states.commit(INITIAL_LABEL, states)
        initial_version_exprs = (
            "1 AS version_no",
            "dump_date AS valid_from",
            "date(NULL) AS valid_to",
        )
        self.periods.commit(
            INITIAL_LABEL,
            self.states.changes(INITIAL_LABEL).selectExpr("*", *initial_version_exprs),
        )

    def apply(self, label: str, title_updates: DataFrame) -> None:
        """Merge one batch of updates. Idempotent, even if replayed under a different label."""
        post_export_updates = title_updates.filter(col("dump_date") > self._export_date)
        incoming_states = _to_daily_states(
            post_export_updates, ~col("is_deleted") & is_series()
        )
        self.states.commit(
            label, get_latest_records(incoming_states, _DAILY_STATE_KEY, ["update_id"])
        )
        affected_states = self.states.read().join(
            self.states.changes(label), "sk_title", "left_semi"
        )
        self.periods.commit(
            label,
            _build_validity_periods(
                get_latest_records(affected_states, _DAILY_STATE_KEY, ["update_id"])
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
        versions = self.periods.read().filter("tracked IS NOT NULL")
        return versions.selectExpr(
            "sk_title",
            "version_no",
            "tracked.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
