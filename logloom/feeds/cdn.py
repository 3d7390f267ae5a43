"""CDN real-time log feed: one tab-separated line per request, including client-side player metrics."""

from __future__ import annotations

from logloom.feeds.declaration import Derived, Feed, Field
from logloom.functions import web
from logloom.functions.numbers import seconds_to_millis
from logloom.functions.times import ingest_latency


def _decoded(name: str, times: int = 1, hidden: bool = False) -> Derived:
    """Return a derived column that percent-decodes a field in place, replacing null with an empty string."""
    return Derived(name, f"coalesce({web.percent_decode(name, times)}, '')", hidden)


# Log line fields, by position. The cmcd_* fields are Common Media Client Data from video players.
LINE_FIELDS = (
    Field("timestamp", "epoch_seconds", 0, primary=True),
    Field("client_ip", "string", 1),
    Field("response_time_to_first_byte", "double", 2),
    Field("response_status_code", "uint32", 3),
    Field("response_content_bytes", "uint64", 4),
    Field("request_method", "string", 5),
    Field("request_protocol_version", "string", 6),
    Field("request_host", "string", 7),
    Field("request_full_path", "string", 8, hidden=True),
    Field("request_total_bytes", "uint64", 9),
    Field("pop", "string", 10),
    Field("edge_request_id", "string", 11),
    Field("cf_distribution_domain_name", "string", 12),
    Field("response_time_to_last_byte", "double", 13),
    Field("http_request_protocol_version", "string", 14),
    Field("client_ip_version", "string", 15, hidden=True),
    Field("request_user_agent", "string", 16),
    Field("request_referer", "string", 17),
    Field("request_cookie", "string", 18),
    Field("request_query_string", "string", 19),
    Field("cache_edge_response_result_type", "string", 20),
    Field("request_x_forwarded_for", "string", 21),
    Field("request_ssl_protocol", "string", 22),
    Field("request_ssl_cipher", "string", 23),
    Field("cache_edge_result_type", "string", 24),
    Field("cf_fle_encrypted_fields", "string", 25),
    Field("cf_fle_status", "string", 26),
    Field("response_content_type", "string", 27),
    Field("response_content_length", "uint64", 28),
    Field("cf_range_start", "string", 29),
    Field("cf_range_end", "string", 30),
    Field("request_port", "uint32", 31),
    Field("cache_edge_detailed_result_type", "string", 32),
    Field("client_country_iso_code", "string", 33),
    Field("request_accept_encoding", "string", 34),
    Field("request_accept", "string", 35),
    Field("cache_behavior_path_pattern", "string", 36),
    Field("request_headers_string", "string", 37, hidden=True),
    Field("request_header_names_string", "string", 38, hidden=True),
    Field("request_headers_count", "uint64", 39),
    Field("cf_primary_distribution_id", "string", 40),
    Field("cf_primary_distribution_dns_name", "string", 41),
    Field("origin_first_byte_latency", "double", 42),
    Field("origin_last_byte_latency", "double", 43),
    Field("client_asn", "string", 44),
    Field("cmcd_encoded_bitrate", "uint64", 45),
    Field("cmcd_buffer_length", "uint64", 46),
    Field("cmcd_buffer_starvation", "boolean", 47),
    Field("cmcd_content_id", "string", 48),
    Field("cmcd_object_duration", "uint64", 49),
    Field("cmcd_deadline", "uint64", 50),
    Field("cmcd_measured_throughput", "uint64", 51),
    Field("cmcd_next_object_request", "string", 52),
    Field("cmcd_next_range_request", "string", 53),
    Field("cmcd_object_type", "string", 54),
    Field("cmcd_playback_rate", "uint8", 55),
    Field("cmcd_requested_maximum_throughput", "uint64", 56),
    Field("cmcd_streaming_format", "string", 57),
    Field("cmcd_session_id", "string", 58),
    Field("cmcd_stream_type", "string", 59),
    Field("cmcd_startup", "uint8", 60),
    Field("cmcd_top_bitrate", "uint64", 61),
    Field("cmcd_version", "uint32", 62),
)

# Logged in seconds and stored as integer milliseconds.
TIMING_FIELDS = (
    "response_time_to_first_byte",
    "response_time_to_last_byte",
    "origin_first_byte_latency",
    "origin_last_byte_latency",
)

CDN = Feed(
    "cdn",
    delimiter="\t",
    width=len(LINE_FIELDS),
    null_markers=("-", ""),
    columns=(
        # Provenance metadata added to every row.
        Derived("ingest_cdn", "'cloudfront'"),
        Derived("ingest_source", "'real time logs'"),
        Derived("ingest_layer", "'edge'"),
        Derived("ingest_transform", "'cdn'"),
        *LINE_FIELDS,
        *(Derived(name, seconds_to_millis(name)) for name in TIMING_FIELDS),
        _decoded("request_user_agent"),
        _decoded("request_referer"),
        _decoded("response_content_type"),
        _decoded("cmcd_session_id"),
        # These are double-encoded: once by the client and again by the log writer.
        _decoded("request_full_path", times=2, hidden=True),
        _decoded("request_query_string", times=2),
        _decoded("cmcd_next_object_request", times=2),
        Derived(
            "request_header_lines",
            web.header_lines("request_headers_string"),
            hidden=True,
        ),
        Derived("client_is_ipv6", "client_ip_version <=> 'IPv6'"),
        Derived("response_range", "concat(cf_range_start, '-', cf_range_end)"),
        Derived("ingest_latency", ingest_latency("timestamp", "arrived_at")),
        Derived("request_path", web.url_path("request_full_path")),
        Derived("request_header_names", web.header_names("request_header_lines")),
        Derived("request_header_values", web.header_values("request_header_lines")),
    ),
)
