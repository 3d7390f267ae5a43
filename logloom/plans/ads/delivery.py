"""Ad break reports: fill rates, creative frequency and tracking beacons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.ads import AD
from logloom.functions.json import scalar_elements
from logloom.functions.times import utc_date
from logloom.operators.frames import summarize, with_columns
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.sources.http import POSITION_COLUMNS

IS_FIRST_ROW_OF_BREAK = "coalesce(creative_pos, 0) = 0"


def deduplicate_events(slots: DataFrame) -> DataFrame:
    """Keep the rows from each event's first POST, dropping sender retries, and add an ``event`` key column.

    Spark applies the rank limit in each task before the shuffle, so a retry storm is filtered map-side.
    """
    position_sql = ", ".join(POSITION_COLUMNS)
    keyed = with_columns(
        slots,
        event=f"struct(requestId, if(requestId IS NULL, struct({position_sql}), NULL))",
    )
    ranked = with_columns(
        keyed, _post=f"rank() OVER (PARTITION BY event ORDER BY {position_sql})"
    )
    return ranked.filter("_post = 1").drop("_post")


def fill_rates(slots: DataFrame) -> DataFrame:
    """Compute break counts, creative counts and the duration-based fill rate per origin, session type and day."""
    duration_filter = f"FILTER (WHERE {IS_FIRST_ROW_OF_BREAK} AND originAvailDuration IS NOT NULL AND filledDuration IS NOT NULL)"
    totals = summarize(
        deduplicate_events(slots).filter("availId IS NOT NULL"),
        ["originId", "sessionType", f"{utc_date('timestamp')} AS event_date"],
        breaks=f"count_if({IS_FIRST_ROW_OF_BREAK})",
        empty_breaks="count_if(creative_pos IS NULL)",
        creatives="count(creative_pos)",
        offered_seconds=f"coalesce(sum(originAvailDuration) {duration_filter}, 0)",
        filled_seconds=f"coalesce(sum(filledDuration) {duration_filter}, 0)",
    )
    return with_columns(totals, fill_rate="try_divide(filled_seconds, offered_seconds)")


def creative_frequency(slots: DataFrame) -> DataFrame:
    """Compute each creative's plays, session reach, maximum frequency per session and back-to-back repeats."""
    previous_creative = (
        "lag(creativeUniqueId) OVER (PARTITION BY event ORDER BY creative_pos)"
    )
    per_session = summarize(
        with_columns(deduplicate_events(slots), before=previous_creative).filter(
            "creativeUniqueId != ''"
        ),
        ["creativeUniqueId", "sessionId"],
        plays="count(*)",
        seconds="sum(coalesce(transcodedAdDuration, 0))",
        repeats="count_if(creativeUniqueId = before)",
    )
    return summarize(
        per_session,
        ["creativeUniqueId"],
        plays="sum(plays)",
        played_seconds="sum(seconds)",
        sessions="count(sessionId)",
        max_per_session="max(if(sessionId IS NULL, 0, plays))",
        back_to_back="sum(repeats)",
    )


def tracking_beacons(creatives: DataFrame) -> DataFrame:
    """Explode each creative's tracking events into one row per tracking URL."""
    key_columns = (*POSITION_COLUMNS, "creative_pos")
    detail_columns = ("timestamp", "sessionId", "creativeUniqueId")
    tracking_events = creatives.selectExpr(
        *key_columns,
        *detail_columns,
        "inline_outer(trackingEvents) AS (event_name, urls)",
    )
    url_array = scalar_elements(
        "from_json(urls, 'array<string>')", "try_parse_json(urls)"
    )
    explode_expr = (
        f"posexplode(if(startswith(urls, '['), {url_array}, NULL)) AS (url_pos, url)"
    )
    return tracking_events.selectExpr(
        *key_columns, "event_name", explode_expr, *detail_columns
    ).filter("url IS NOT NULL")


def ad_fill_rates(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report how much of the available ad time was filled."""
    columns = (
        "requestId",
        "availId",
        "originId",
        "sessionType",
        "originAvailDuration",
        "filledDuration",
    )
    return fill_rates(Logs(spark, data_dir, period).rows(AD, *columns))


def ad_creative_frequency(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report each creative's reach and frequency across viewing sessions."""
    columns = ("requestId", "sessionId", "creativeUniqueId", "transcodedAdDuration")
    return creative_frequency(Logs(spark, data_dir, period).rows(AD, *columns))


def ad_tracking_beacons(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List every tracking URL, for reconciliation against ad server counts."""
    columns = ("sessionId", "creativeUniqueId", "trackingEvents")
    return tracking_beacons(Logs(spark, data_dir, period).rows(AD, *columns))
