"""Feed declarations that map each log type to a typed table keyed by event time."""

from logloom.feeds.ads import AD
from logloom.feeds.cdn import CDN
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import (
    ENCODER,
    ENCODER_METRICS,
    PACKAGER_EGRESS,
    PACKAGER_INGRESS,
    PACKAGER_METRICS,
)
from logloom.feeds.waf import WAF

# Built-in feeds, keyed by the landing table that holds their raw input.
FEEDS_BY_SOURCE = {
    "cdn_records": (CDN,),
    "deliveries": (
        WAF,
        ENCODER,
        ENCODER_METRICS,
        PACKAGER_EGRESS,
        PACKAGER_INGRESS,
        PACKAGER_METRICS,
    ),
    "http_batches": (GATEWAY, AD),
}
FEEDS = {feed.name: feed for feeds in FEEDS_BY_SOURCE.values() for feed in feeds}
SOURCE_BY_FEED = {
    feed.name: source for source, feeds in FEEDS_BY_SOURCE.items() for feed in feeds
}
