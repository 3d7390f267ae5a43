"""Read raw logs and lookup tables from the landing folder, which has one Parquet file or folder per table."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.entries import ENTRIES_TYPE
from logloom.operators.frames import repartition_by_size
from logloom.session import ALLOW_DUPLICATE_JSON_KEYS
from logloom.storage.folders import Folder, escape_glob

SCHEMAS = {
    "cdn_records": "record_id bigint, distribution_id string, arrived_at timestamp, line string",
    "deliveries": "delivery_id bigint, feed string, received_at timestamp, body string",
    "http_batches": """
        batch_id bigint, table_name string, transform_name string, received_at timestamp, body string""",
    "waf_files": "file_path string, modified_at timestamp, content string",
    "syslog_records": "record_id string, batch_id bigint, arrived_at timestamp, data string",
    "waf_log": f"""
        ingest_source string, ingest_cdn string, ingest_layer string, ingest_transform string,
        version string, timestamp timestamp, client_country_iso_code string, client_ip string,
        request_query_string string, request_method string, http_request_protocol_version string,
        request_id string, request_path string, waf_action string, waf_source_id string,
        waf_responsecodesent string, waf_ja3_fingerprint string,
        waf_nonterminatingmatchingrules array<string>, waf_ratebasedrulelist array<string>,
        waf_rulegrouplist array<string>, waf_requestid string, waf_terminatingruleid string,
        waf_terminatingrulematchdetails array<string>, waf_excludedrules array<string>,
        waf_requestheadersinserted array<string>, waf_terminatingruletype string, waf_webaclid string,
        http_headers {ENTRIES_TYPE}, waf_captcharesponse {ENTRIES_TYPE}, waf_challengeresponse {ENTRIES_TYPE}""",
    "feed_routes": """
        route_id bigint, table_name string, transform_name string, feed string, is_default boolean""",
    "locations": """
        entry_id bigint, postal_code string, city string, region string, region_code string,
        country string, continent string, latitude string, longitude string, timezone string,
        colo string, client_ip string, metro_code string""",
    "asn_ranges": "ip_from bigint, ip_to bigint, asn bigint, as_organization string",
    "city_ranges": """
        ip_from bigint, ip_to bigint, country string, city string, postal_code string,
        latitude double, longitude double""",
    "dashboard_views": """
        view_id bigint, range_start timestamp, range_end timestamp, interval_seconds int,
        host array<string>, request_method array<string>, waf_action array<string>,
        request_path array<string>, client_country_iso_code array<string>, client_ip array<string>,
        waf_requestid array<string>, x_amz_cf_id array<string>, user_agent array<string>""",
}

# The unique ID column of each raw table that feeds read. IDs increase with arrival time.
ROW_ID_COLUMNS = {
    "cdn_records": "record_id",
    "deliveries": "delivery_id",
    "http_batches": "batch_id",
}
# The raw text column of each of those tables.
RAW_TEXT_COLUMNS = {"cdn_records": "line", "deliveries": "body", "http_batches": "body"}


class LandingReader:
    """Reads ``<folder>/<table>.parquet`` with the declared schema, without schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._given: dict[str, DataFrame] = {}

    def with_table(self, name: str, df: DataFrame) -> Self:
        """Return a copy of this reader that overrides a table with ``df``, such as a stream or a micro-batch."""
        reader = copy(self)
        reader._given = {**self._given, name: df}
        return reader

    def with_files(self, name: str, files: Sequence[str]) -> Self:
        """Return a copy of this reader that restricts a table to the given ``files``."""
        paths = [escape_glob(f"{self.folder}/{file}") for file in files]
        read_options = (
            {"basePath": self.path(name)} if any("/" in file for file in files) else {}
        )
        return self.with_table(
            name,
            self.spark.read.schema(SCHEMAS[name])
            .options(**read_options)
            .parquet(*paths),
        )

    def dealt_out(self, name: str) -> Self:
        """Return a copy with a ``RAW_TEXT_COLUMNS`` table repartitioned so one task can parse and hold each partition."""
        return self.with_table(
            name,
            repartition_by_size(
                self.table(name), RAW_TEXT_COLUMNS[name], ROW_ID_COLUMNS[name]
            ),
        )

    def files(self, name: str) -> DataFrame:
        """List a table's files with their relative ``file_path`` and ``size``."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        relative_path_start = len(Folder(self.spark, self.folder).uri().rstrip("/")) + 2
        return files_df.selectExpr(
            f"substr(path, {relative_path_start}) AS file_path", "length AS size"
        )

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists, either as an override or in the folder."""
        return name in self._given or Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``, or return its override."""
        if name in self._given:
            return self._given[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up files added to its folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(self.path(name))
