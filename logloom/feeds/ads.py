"""Ad insertion feed: one JSON event posted per ad break (avail), exploded to one row per creative."""

from __future__ import annotations

from dataclasses import replace

from logloom.feeds.declaration import Each, Feed, Field
from logloom.feeds.media import ISO_TIME_UTC

# One row per event, with its creatives still in an array of JSON strings.
_AD_BREAK_FEED = Feed(
    "ad",
    (
        Field("timestamp", "datetime", "/eventTimestamp", ISO_TIME_UTC, primary=True),
        Field("awsAccountId"),
        Field("originId"),
        Field("customerId"),
        Field("eventType"),
        Field("sessionType"),
        Field("requestId"),
        Field("eventDescription"),
        Field("sessionId"),
        Field("source_sessionId"),
        Field("availId", "string", "/avail/availId"),
        Field("originAvailDuration", "double", "/avail/originAvailDuration"),
        Field("numAds", "int32", "/avail/numAds"),
        Field("filledDuration", "double", "/avail/filledDuration"),
        Field("fillRate", "double", "/avail/fillRate"),
        Field(
            "driftMillisecondsAtAvailStart",
            "int64",
            "/avail/driftMillisecondsAtAvailStart",
        ),
        Field("slate_uri", "string", "/avail/slateAd/uri"),
        Field("slate_duration", "double", "/avail/slateAd/transcodedAdDuration"),
        Field("creatives", "array<json>", "/avail/creativeAds"),
    ),
)

_CREATIVE_FIELDS = (
    Field("uri"),
    Field("creativeUniqueId"),
    Field("adSystem"),
    Field("vastDuration", "double"),
    Field("transcodedAdDuration", "double"),
    Field("trackingEvents", "map<string,json>"),
)

AD = replace(_AD_BREAK_FEED, each=Each("creatives", "creative_pos", _CREATIVE_FIELDS))
