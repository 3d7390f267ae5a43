"""Parse delivery envelopes: ``{"requestId", "timestamp", "records": [{"data": <base64>}]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.functions import json
from logloom.functions.encoding import from_base64, decode_utf8
from logloom.functions.times import read_epoch_millis
from logloom.operators.frames import MetricsCollector, evaluate_once
from logloom.sources.records import (
    ERROR_COLUMN,
    RAW_COLUMN,
    TEXT_COLUMN,
    UNROUTED,
    Records,
    origin_columns,
)

POSITION_COLUMNS = ("delivery_id", "record_pos", "piece_pos")

_ENVELOPE_FIELDS = (
    "requestId: string",
    "timestamp: string",
    "records: array<struct<data: string>>",
)


def delivery_records(
    deliveries: DataFrame, tally: MetricsCollector | None = None, routed: str = "true"
) -> Records:
    """Explode envelopes into individual JSON events, without a shuffle and without dropping any input.

    Each row also has the delivery's ``feed`` and ``received_at``, and the envelope's ID and timestamp
    as ``envelope_id`` and ``envelope_timestamp``. A malformed envelope produces one ``bad_envelope`` row,
    a record that is not base64-encoded UTF-8 produces one ``bad_record`` row, and a delivery whose ``feed``
    fails the ``routed`` predicate produces one ``unrouted`` row.
    """
    metadata = (
        "delivery_id",
        "feed",
        "received_at",
        "envelope_id",
        "envelope_timestamp",
        *origin_columns(deliveries),
    )
    records = _parse_envelopes(deliveries, routed).selectExpr(
        *metadata,
        "payloads IS NULL AS broken",
        "posexplode(coalesce(payloads, array(body))) AS (record_pos, data)",
    )
    records = evaluate_once(
        records, "payload", f"if(broken, NULL, {decode_utf8(from_base64('data'))})"
    )
    events = records.selectExpr(
        *metadata,
        "if(broken, NULL, record_pos) AS record_pos",
        f"""CASE WHEN NOT {routed} THEN '{UNROUTED}' WHEN broken THEN 'bad_envelope'
                 WHEN payload IS NULL THEN 'bad_record' END AS {ERROR_COLUMN}""",
        f"if(payload IS NULL, array(data), {json.split_payload('payload')}) AS pieces",
    )
    if tally:
        events = tally.watch(events, records="size(pieces)")
    events = events.selectExpr(
        *metadata,
        "record_pos",
        ERROR_COLUMN,
        "posexplode(coalesce(pieces, array())) AS (piece_pos, piece)",
    )
    df = events.selectExpr(
        *metadata,
        "record_pos",
        f"if({ERROR_COLUMN} IS NULL, piece_pos, NULL) AS piece_pos",
        f"if({ERROR_COLUMN} IS NULL, piece, NULL) AS {TEXT_COLUMN}",
        ERROR_COLUMN,
        f"piece AS {RAW_COLUMN}",
    )
    return Records(df, "deliveries", POSITION_COLUMNS, origin_columns(deliveries))


def _parse_envelopes(deliveries: DataFrame, routed: str) -> DataFrame:
    """Add the envelope's ID, timestamp and array of base64 ``payloads``. All are null if it is malformed."""
    parsed = evaluate_once(
        deliveries, "attempt", json.parse_object("body", _ENVELOPE_FIELDS)
    )
    first_item = "get(attempt.items, 0)"
    # from_json misparses arrays that contain non-object elements, so fall back to the variant parser.
    variant_fallback = f"try_variant_get(try_parse_json(body), '$', 'struct<{', '.join(_ENVELOPE_FIELDS)}>')"
    parsed = evaluate_once(
        parsed,
        "envelope",
        f"""CASE WHEN {json.matches_object_schema("attempt")}
                 THEN struct({first_item}.requestId, {first_item}.timestamp, {first_item}.records)
                 WHEN {json.is_object("body")} THEN {variant_fallback} END""",
    )
    envelope_id = json.scalar_text("envelope.requestId", "body", ["requestId"])
    return parsed.selectExpr(
        "*",
        f"if(envelope.records IS NULL, NULL, {envelope_id}) AS envelope_id",
        "if(envelope.records IS NULL, NULL, envelope.timestamp) AS envelope_timestamp",
        f"if({routed}, envelope.records.data, NULL) AS payloads",
    )


def unwrap(deliveries: DataFrame) -> DataFrame:
    """Return every payload fragment of every delivery as text, with a ``status`` of ``ok`` or an error code."""
    return delivery_records(deliveries).frame.selectExpr(
        *POSITION_COLUMNS,
        "feed",
        "envelope_id",
        f"{read_epoch_millis('envelope_timestamp')} AS envelope_time",
        f"coalesce({ERROR_COLUMN}, if({json.is_object(TEXT_COLUMN)}, 'ok', 'bad_json')) AS status",
        f"{RAW_COLUMN} AS piece",
    )
