"""Builds raw logs for the tests. All addresses, hosts and messages are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.feeds.cdn import LINE_FIELDS
from logloom.sources.landing import SCHEMAS

START = datetime(2024, 3, 2, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def epoch_millis(seconds: float) -> int:
    return int(START.timestamp()) * 1000 + round(seconds * 1000)


def iso_timestamp(seconds: float, zone: str = "Z") -> str:
    return at(seconds).replace(tzinfo=None).isoformat(timespec="milliseconds") + zone


def encoded(payload: str | bytes) -> str:
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def key_value_entries(*pairs: tuple) -> list[dict]:
    return [{"key": key, "value": value} for key, value in pairs]


def cdn_line(seconds: float = 0, **fields) -> str:
    fields = {"timestamp": f"{epoch_millis(seconds) / 1000:.3f}", **fields}
    assert set(fields) <= {field.name for field in LINE_FIELDS}
    return "\t".join(str(fields.get(field.name, "-")) for field in LINE_FIELDS)


def cdn_records(*lines: str | None) -> list[dict]:
    return [
        {
            "record_id": index,
            "distribution_id": "d",
            "arrived_at": at(100),
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def envelope(*payloads: str | bytes, request_id: str | None = "envelope-1") -> str:
    records = [{"data": encoded(payload)} for payload in payloads]
    return json.dumps(
        {"requestId": request_id, "timestamp": epoch_millis(500), "records": records}
    )


def delivery(
    delivery_id: int, feed: str | None, *events: dict, received: float = 0, **options
) -> dict:
    body = envelope("\n".join(map(json.dumps, events)), **options)
    return {
        "delivery_id": delivery_id,
        "feed": feed,
        "received_at": at(received),
        "body": body,
    }


def http_batch(
    batch_id: int,
    *events,
    table: str | None = "api",
    transform: str | None = None,
    received: float = 0,
) -> dict:
    return {
        "batch_id": batch_id,
        "table_name": table,
        "transform_name": transform,
        "received_at": at(received),
        "body": json.dumps(events),
    }


def syslog_records(*lines: str | bytes, arrived_at: datetime = START) -> list[dict]:
    return [
        {
            "record_id": f"r{index}",
            "batch_id": 1,
            "arrived_at": arrived_at,
            "data": encoded(line),
        }
        for index, line in enumerate(lines)
    ]


ROUTES = [
    {
        "route_id": 1,
        "table_name": "api",
        "transform_name": "main",
        "feed": "gateway",
        "is_default": True,
    },
    {
        "route_id": 2,
        "table_name": "api",
        "transform_name": "spots",
        "feed": "ad",
        "is_default": True,
    },
    {
        "route_id": 3,
        "table_name": "ads",
        "transform_name": "spots",
        "feed": "ad",
        "is_default": True,
    },
    {
        "route_id": 4,
        "table_name": "trial/a=b",
        "transform_name": "main",
        "feed": "gateway",
        "is_default": False,
    },
]


def write_landing(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every landing table as Parquet. Tables not in ``tables`` are written empty."""
    assert set(tables) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        arrow_table = pyarrow.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pyarrow.parquet.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
