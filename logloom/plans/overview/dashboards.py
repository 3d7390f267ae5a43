"""Dashboards for the CDN, encoder, packager, gateway and ad feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS_BY_SOURCE
from logloom.feeds.ads import AD
from logloom.feeds.cdn import CDN
from logloom.feeds.declaration import Feed
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import (
    ENCODER,
    ENCODER_METRICS,
    PACKAGER_EGRESS,
    PACKAGER_INGRESS,
)
from logloom.functions.sql import literal, may_reference_column
from logloom.functions.times import HOUR, time_bucket
from logloom.operators.frames import summarize, union_all
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.ads.delivery import IS_FIRST_ROW_OF_BREAK
from logloom.plans.cdn.playback import HAS_SESSION_ID
from logloom.plans.cdn.traffic import RESPONSE_BYTES, IS_CACHE_HIT
from logloom.plans.logs import Logs
from logloom.plans.media.metrics import COUNT, HAS_READING, SUM
from logloom.storage.tables import Warehouse


@dataclass(frozen=True)
class Panel:
    """A chart of ``sum(amount)``, or of ``sum(amount) / sum(per)``, with one series per ``label``.

    All three are SQL expressions over the feed's rows. Rows with a null amount are excluded.
    """

    name: str
    label: str = "NULL"
    amount: str = "1"
    per: str = "NULL"
    over_time: bool = True


@dataclass(frozen=True)
class Section:
    """The panels of one dashboard that read the same feed, optionally filtered by ``where``."""

    dashboard: str
    feed: Feed
    panels: Sequence[Panel]
    where: str = "true"

    def columns(self) -> list[str]:
        """Return the feed columns required by the panels and the filter."""
        sql = " ".join(
            [
                self.where,
                *(f"{panel.label} {panel.amount} {panel.per}" for panel in self.panels),
            ]
        )
        return [
            self.feed.primary.name,
            *(name for name in self.feed.stored if may_reference_column(sql, name)),
        ]


def _status_class(status_col: str) -> str:
    return f"concat(left(string({status_col}), 1), 'xx')"


SECTIONS = (
    Section(
        "cdn",
        CDN,
        (
            Panel("requests_by_status", _status_class("response_status_code")),
            Panel("bytes_sent", amount=RESPONSE_BYTES),
            Panel("cache_hit_ratio", amount=f"if({IS_CACHE_HIT}, 1, 0)", per="1"),
            Panel(
                "stall_ratio",
                amount=f"if({HAS_SESSION_ID}, if(cmcd_buffer_starvation, 1, 0), NULL)",
                per="1",
            ),
            Panel(
                "mean_first_byte_ms_by_pop",
                "pop",
                "response_time_to_first_byte",
                "1",
                over_time=False,
            ),
            Panel("requests_by_country", "client_country_iso_code", over_time=False),
        ),
    ),
    Section(
        "encoder",
        ENCODER,
        (
            Panel("messages_by_level", "level"),
            Panel(
                "errors_by_channel",
                "channel_id",
                "if(level = 'error', 1, NULL)",
                over_time=False,
            ),
        ),
    ),
    Section(
        "encoder",
        ENCODER_METRICS,
        (
            Panel(
                "mean_by_metric",
                "metric_name",
                f"if({HAS_READING}, {SUM}, NULL)",
                COUNT,
            ),
        ),
    ),
    Section(
        "packager",
        PACKAGER_EGRESS,
        (
            Panel("plays_by_status", _status_class("statusCode")),
            Panel("mean_processing_seconds", amount="processingTime", per="1"),
            Panel("sent_bytes_by_channel", "channelId", "sentBytes", over_time=False),
        ),
    ),
    Section(
        "packager",
        PACKAGER_INGRESS,
        (
            Panel("uploads_by_status", _status_class("statusCode")),
            Panel(
                "received_bytes_by_channel",
                "channelId",
                "receivedBytes",
                over_time=False,
            ),
        ),
    ),
    Section(
        "gateway",
        GATEWAY,
        (
            Panel("requests_by_status", _status_class("statusCode")),
            Panel(
                "mean_duration_ms_by_route",
                "routePath",
                "durationMs",
                "1",
                over_time=False,
            ),
            Panel("requests_by_country", "country", over_time=False),
        ),
    ),
    Section(
        "ad",
        AD,
        (
            Panel("events_by_type", "eventType"),
            Panel(
                "fill_rate_by_session_type",
                "sessionType",
                "if(originAvailDuration > 0, filledDuration, NULL)",
                "originAvailDuration",
            ),
            Panel(
                "mean_drift_ms_by_origin",
                "originId",
                "driftMillisecondsAtAvailStart",
                "1",
                over_time=False,
            ),
        ),
        where=IS_FIRST_ROW_OF_BREAK,
    ),
)


def aggregate_panels(
    df: DataFrame, section: Section, bucket_seconds: int = HOUR
) -> DataFrame:
    """Aggregate a section's panels in one pass into ``dashboard``, ``panel``, ``bucket``, ``label`` and ``value``."""
    bucket = time_bucket(section.feed.primary.name, bucket_seconds)
    stack_args = ", ".join(
        f"{literal(panel.name)}, {bucket if panel.over_time else 'timestamp(NULL)'}, "
        f"string({panel.label}), double({panel.amount}), double({panel.per})"
        for panel in section.panels
    )
    unpivoted = df.filter(section.where).selectExpr(
        f"stack({len(section.panels)}, {stack_args}) AS (panel, bucket, label, amount, per)"
    )
    return summarize(
        unpivoted.filter("amount IS NOT NULL"),
        [f"{literal(section.dashboard)} AS dashboard", "panel", "bucket", "label"],
        value="try_divide(sum(amount), coalesce(sum(per), 1))",
    )


def feed_dashboards_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_seconds: int = HOUR,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Recompute and store the panels of the CDN, encoder, packager, gateway and ad dashboards."""
    logs = Logs(spark, data_dir, period)
    table = Warehouse(spark, output_dir).table("feed_dashboards")
    delivery_sections = [
        section for section in SECTIONS if section.feed in FEEDS_BY_SOURCE["deliveries"]
    ]
    inputs = [
        *zip(
            logs.delivered_rows(
                *(section.feed.only(section.columns()) for section in delivery_sections)
            ),
            delivery_sections,
        ),
        *(
            (logs.rows(section.feed, *section.columns()), section)
            for section in SECTIONS
            if section not in delivery_sections
        ),
    ]
    section_dfs = (
        aggregate_panels(df, section, bucket_seconds) for df, section in inputs
    )
    table.overwrite(union_all(section_dfs), partition_by=["dashboard"])
    return table.read()
