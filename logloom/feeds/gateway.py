"""API gateway log feed: one JSON event posted per request."""

from __future__ import annotations

from logloom.feeds.declaration import Derived, Feed, Field
from logloom.functions.entries import extract_key_value_pairs
from logloom.functions.numbers import random_tag

# Gateway timestamp format: ISO 8601 in UTC with exactly three fractional-second digits.
TIME_PARTS_PATTERN = (
    r"(?<year>\d{4})-(?<month>\d{2})-(?<day>\d{2})"
    r"T(?<hour>\d{2}):(?<minute>\d{2}):(?<second>\d{2})\.(?<fraction>\d{3})Z"
)

GATEWAY = Feed(
    "gateway",
    null_markers=("-", "null"),
    columns=(
        Derived("auto_random_string", random_tag()),
        Derived("auto_key_value_map", extract_key_value_pairs("hashmap_message")),
        Field("accountName"),
        Field("asOrganization"),
        Field("asn"),
        Field("city"),
        Field("clientIP"),
        Field("colo"),
        Field("continent"),
        Field("country"),
        Field("deploymentName"),
        Field("durationMs", "int32"),
        Field("hashmap_message"),
        Field("instanceId"),
        Field("latitude"),
        Field("logSourceVersion"),
        Field("longitude"),
        Field("method"),
        Field("metroCode"),
        Field("operationId"),
        Field("postalCode"),
        Field("projectName"),
        Field("region"),
        Field("regionCode"),
        Field("requestId"),
        Field("routePath"),
        Field("statusCode", "uint32"),
        Field("systemRouteName"),
        Field("timestamp", "datetime_parts", format=TIME_PARTS_PATTERN, primary=True),
        Field("timezone"),
        Field("url"),
        Field("userSub"),
        Field("gatewayUserAgent"),
    ),
)
