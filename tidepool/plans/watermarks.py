"""Watermark audits and late-data jobs over the behavior log in arrival (log id) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import micros
from tidepool.operators import lateness
from tidepool.session import use_utc
from tidepool.sources.tables import behavior_events, visits


def _log(spark, root) -> DataFrame:
    """Distinct messages with an event time, in the columns the audits use."""
    return behavior_events(spark, root).select("log_id", "msg_partition", "ts_ms")


def watermark_bounded(spark: SparkSession, root: str, delay="5 seconds") -> DataFrame:
    """Watermark in force at each message under a fixed tolerated disorder."""
    out = lateness.with_watermarks(_log(spark, root), "log_id", "ts_ms", delay)
    return out.select("log_id", "ts_ms", "max_ts_ms", "watermark_ms")


def watermark_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Watermark assuming ascending times (no delay), with out-of-order rows marked."""
    out = lateness.with_watermarks(_log(spark, root), "log_id", "ts_ms", 0)
    ooo = F.coalesce(F.col("ts_ms") < F.col("watermark_ms") + 1, F.lit(False))
    return out.select("log_id", "ts_ms", "max_ts_ms", "watermark_ms", ooo.alias("out_of_order"))


def flag_late_rows(spark: SparkSession, root: str, delay=0) -> DataFrame:
    """Each message marked late when it arrives behind the watermark, with how far behind."""
    out = lateness.late_flags(_log(spark, root), "log_id", "ts_ms", delay)
    return out.select("log_id", "ts_ms", "is_late", "lateness_ms")


def late_side_output(spark: SparkSession, root: str, size="5 seconds", delay="5 seconds") -> DataFrame:
    """Tumbling counts of accepted messages plus the messages diverted after their window closed."""
    use_utc(spark)
    return lateness.side_output(_log(spark, root), "log_id", "ts_ms", size, delay)


def allowed_lateness(spark: SparkSession, root: str, size="5 seconds", delay="5 seconds",
                     grace="5 seconds") -> DataFrame:
    """On-time, late and diverted firings of tumbling counts with a grace period."""
    use_utc(spark)
    return lateness.allowed_lateness(_log(spark, root), "log_id", "ts_ms", size, delay, grace)


def watermark_punctuated(spark: SparkSession, root: str, marker=None) -> DataFrame:
    """Watermark of the visit stream that only marker visits (by default user 'guest') advance."""
    m = F.col("user_name") == "guest" if marker is None else marker
    out = lateness.punctuated(visits(spark, root), "visit_id", "ts_ms", m)
    return out.select("visit_id", "ts_ms", "is_marker", "watermark_ms")


def watermark_by_source(spark: SparkSession, root: str, delay="5 seconds") -> DataFrame:
    """Per source partition watermarks and the combined watermark, their minimum.

    One running-maximum column is kept per source partition; the partition list
    is topic metadata (a few hundred at most), read with one small aggregate.
    """
    d_ms = micros(delay) // 1000
    log = _log(spark, root)
    parts = sorted(r[0] for r in log.select("msg_partition").distinct().collect()) or [0]
    cols = {f"_m{p}": F.when(F.col("msg_partition") == p, F.col("ts_ms")) for p in parts}
    out = lateness.prefix_max(log, "log_id", cols, inclusive=True)
    own = F.coalesce(*[F.when(F.col("msg_partition") == p, F.col(f"_m{p}")) for p in parts])
    all_seen = F.lit(True)
    for p in parts:
        all_seen = all_seen & F.col(f"_m{p}").isNotNull()
    low = F.least(*[F.col(f"_m{p}") for p in parts]) if len(parts) > 1 else F.col(f"_m{parts[0]}")
    return out.select("log_id", "msg_partition", (own - F.lit(d_ms + 1)).alias("partition_watermark_ms"),
                      F.when(all_seen, low - F.lit(d_ms + 1)).alias("combined_watermark_ms"))


# Expected results over the same tables, in DuckDB SQL.
_LOG = r"""(SELECT DISTINCT log_id, msg_partition, ts_ms FROM behavior_log WHERE ts_ms IS NOT NULL)"""

WATERMARK_BOUNDED_SQL = f"""
SELECT log_id, ts_ms, max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms,
       max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS watermark_ms
FROM {_LOG}
"""

WATERMARK_MONOTONIC_SQL = f"""
SELECT log_id, ts_ms, max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms,
       max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms,
       coalesce(ts_ms < max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
         AS out_of_order
FROM {_LOG}
"""

FLAG_LATE_ROWS_SQL = f"""
SELECT log_id, ts_ms, coalesce(ts_ms < wm, false) AS is_late, CASE WHEN ts_ms < wm THEN wm - ts_ms ELSE 0 END AS lateness_ms
FROM (SELECT *, max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM {_LOG})
"""

LATE_SIDE_OUTPUT_SQL = f"""
WITH r AS (SELECT log_id, ts_ms // 5000 * 5000 AS ws,
                  coalesce(max(ts_ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001
                           >= ts_ms // 5000 * 5000 + 4999, false) AS late FROM {_LOG})
SELECT 'window' AS kind, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS row_count, NULL::BIGINT AS log_id FROM r WHERE NOT late GROUP BY ws
UNION ALL
SELECT 'late', make_timestamp(ws * 1000), make_timestamp((ws + 5000) * 1000), NULL, log_id FROM r WHERE late
"""

WATERMARK_PUNCTUATED_SQL = """
SELECT visit_id, ts_ms, user_name = 'guest' AS is_marker,
       max(CASE WHEN user_name = 'guest' THEN ts_ms - 1 END)
         OVER (ORDER BY visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
FROM (SELECT DISTINCT * FROM url_visits)
"""
