"""Web application firewall (WAF) logs: one JSON event per inspected request."""

from __future__ import annotations

from logloom.feeds.declaration import Derived, Feed, Field
from logloom.functions.entries import entries_by_position, lookup_entry
from logloom.functions.web import percent_decode

# Headers that the dashboard filters on, keyed by their column name in the stored table.
FILTERED_HEADERS = {
    "host": "host",
    "x_amz_cf_id": "x-amz-cf-id",
    "user_agent": "user-agent",
}


def build_waf_feed(name: str, time_source: str) -> Feed:
    """Build the WAF feed for table ``name``, reading the primary timestamp from ``time_source``."""
    return Feed(
        name,
        (
            # Provenance columns added to every row.
            Derived("ingest_source", "'firehose'"),
            Derived("ingest_cdn", "'waf'"),
            Derived("ingest_layer", "'edge'"),
            Derived("ingest_transform", "'waf'"),
            Field("version", source="/formatVersion"),
            Field("timestamp", "epoch_millis", time_source, primary=True),
            Field("client_country_iso_code", source="/httpRequest/country"),
            Field("client_ip", source="/httpRequest/clientIp"),
            Field("request_query_string", source="/httpRequest/args"),
            Derived("request_query_string", percent_decode("request_query_string")),
            Field("request_method", source="/httpRequest/httpMethod"),
            Field("http_request_protocol_version", source="/httpRequest/httpVersion"),
            Field("request_id", source="/httpRequest/requestId"),
            Field("request_path", source="/httpRequest/uri"),
            Field("waf_action", source="/action"),
            Field("waf_source_id", source="/httpSourceId"),
            Field("waf_responsecodesent", source="/responseCodeSent"),
            Field("waf_ja3_fingerprint", source="/ja3Fingerprint"),
            Field(
                "waf_nonterminatingmatchingrules",
                "array<string>",
                "/nonTerminatingMatchingRules",
            ),
            Field("waf_ratebasedrulelist", "array<string>", "/rateBasedRuleList"),
            Field("waf_rulegrouplist", "array<string>", "/ruleGroupList"),
            Field("waf_requestid", source=("@envelope_id", "/requestId")),
            Field("waf_terminatingruleid", source="/terminatingRuleId"),
            Field(
                "waf_terminatingrulematchdetails",
                "array<string>",
                "/terminatingRuleMatchDetails",
            ),
            Field("waf_excludedrules", "array<string>", "/excludedRules"),
            Field(
                "waf_requestheadersinserted", "array<string>", "/requestHeadersInserted"
            ),
            Field("waf_terminatingruletype", source="/terminatingRuleType"),
            Field("waf_webaclid", source="/webaclId"),
            Field(
                "headers",
                "array<map<string,string>>",
                "/httpRequest/headers",
                default=[{"none": "true"}],
                hidden=True,
            ),
            Derived("http_headers", entries_by_position("headers")),
            Field("waf_captcharesponse", "map<string,string>", "/captchaResponse"),
            Field("waf_challengeresponse", "map<string,string>", "/challengeResponse"),
        ),
        promoted={
            column: lookup_entry("http_headers", header)
            for column, header in FILTERED_HEADERS.items()
        },
        indexed=("client_ip", "waf_requestid", "request_id", "x_amz_cf_id"),
    )


WAF = build_waf_feed("waf", "/timestamp")
WAF_BY_DELIVERY_TIME = build_waf_feed("waf_by_delivery_time", "@envelope_timestamp")
