"""Synthetic log data with heavy key skew and frequent collisions.

Values have low cardinality and include nulls and empty strings. One hot key accounts for about half
of the rows, rows are duplicated and arrive out of order, and timestamps fall on or one millisecond
either side of every time boundary used by the jobs.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    delivery,
    encoded,
    key_value_entries,
    iso_timestamp,
    epoch_millis,
)

DAY = 86_400


class SkewedDataGenerator(Random):
    def hot(self, hot_value, *other_values):
        return hot_value if self.random() < 0.5 else self.choice(other_values)

    def one(self, *values):
        return self.choice(values)

    def some(self, *values) -> list:
        return self.choices(values, k=self.randrange(4))

    def moment(self) -> float:
        base = self.hot(0, -4 * DAY, -2 * DAY, -DAY, DAY, 2 * DAY)
        return (
            base
            + self.one(60, 120, 300, 1800) * self.randrange(-3, 4)
            + self.one(0, 0, 0.001, -0.001)
        )

    def client(self):
        return self.hot(
            "10.0.0.1",
            "10.0.64.0",
            "010.0.63.255",
            "10.0.0.256",
            "2001:db8::1",
            "10.9.9.9",
            "é",
            None,
        )

    def request_id(self):
        return self.one("hot", None, *(f"id{self.randrange(150)}" for _ in range(3)))

    def cdn(self, record_id: int) -> dict:
        host = self.hot("a.example", "a.example.net", "A.example", "-")
        pages = ["/", *(f"/p{n}" for n in range(14))]
        site = self.one("https://a.example", f"http://{host}", "ftp://a.example")
        line = cdn_line(
            self.moment(),
            client_ip=self.client() or "-",
            edge_request_id=self.request_id() or "",
            request_host=host,
            request_full_path=self.one(
                *pages, "-", "/%2570%31?x=1", "https://a.example/p2#top"
            ),
            request_referer=site + self.one(*pages, "", "?x"),
            response_content_type=self.hot(
                "text/html;%20charset=utf-8", "video/mp4", "-"
            ),
            response_status_code=self.one(200, 399, 400, 499, 500, 599, 600, "x"),
            response_content_bytes=self.one(0, 10, 10, 5_000_000_000, -1),
            response_time_to_first_byte=self.one(
                "1.001", "-", "-0.5", f"{self.uniform(0, 9):.4f}", "5000000"
            ),
            response_time_to_last_byte=self.one("0.25", "-", "7"),
            origin_first_byte_latency=self.one("0.1", "-"),
            request_headers_string="".join(
                self.some(
                    "host:a%0A", "host:b%0A", "Host:a%20b%0A", ":path:/%0A", "cut"
                )
            ),
            pop=self.hot("X", "Y", "-"),
            cache_edge_result_type=self.one("Hit", "RefreshHit", "hit", "Miss", "-"),
            cmcd_session_id=self.hot("s%201", "s 1", "s2", "s3", "s4", "s5", "-"),
            cmcd_object_type=self.hot("v", "v", "a", "-"),
            cmcd_encoded_bitrate=self.one(400, 800, 1600, "-"),
            cmcd_buffer_starvation=self.one(1, 0, "-"),
            cmcd_content_id=self.one("c1", "c2", "-"),
            cmcd_measured_throughput=self.one(0, 900, "-"),
        )
        line = self.one(*[line] * 20, None, "", line + "\textra", "x" + line)
        return {
            "record_id": record_id,
            "distribution_id": "d",
            "arrived_at": at(self.moment()),
            "line": line,
        }

    def waf_row(self) -> dict:
        headers = [
            ("host", "a"),
            ("host", None),
            ("Host", "b"),
            ("host", "c"),
            (None, "x"),
            ("user-agent", "bot"),
        ]
        statuses = [
            ("status", "PASSED"),
            ("status", None),
            ("Status", "FAILED"),
            ("responseCode", "202"),
        ]
        return {
            **dict.fromkeys(
                ["ingest_source", "ingest_cdn", "ingest_layer", "ingest_transform"],
                "test",
            ),
            "timestamp": at(self.moment() + self.one(0, 0, 0.000001)),
            "request_id": self.request_id(),
            "client_ip": self.one(self.client(), f"10.1.0.{self.randrange(60)}"),
            "client_country_iso_code": self.hot("US", "us", "NA", " US", None),
            "request_method": self.hot("GET", None, *(f"M{n}" for n in range(12))),
            "request_path": self.one("/", "/a", "/it's", None),
            "waf_action": self.one("ALLOW", "BLOCK", "BLOCK", "block", None),
            "waf_webaclid": self.hot("acl", "other", None),
            "waf_ja3_fingerprint": self.one(
                "", None, f"f{self.randrange(40)}", f"f{self.randrange(40)}"
            ),
            "waf_terminatingruleid": self.one("r1", None),
            "waf_rulegrouplist": self.one(None, self.some("r1", "r2", None)),
            "waf_excludedrules": self.some("r1", ""),
            "http_headers": self.hot(
                key_value_entries(*self.some(*headers)),
                None,
                key_value_entries(headers[0]),
            ),
            "waf_captcharesponse": self.one(
                None, key_value_entries(*self.some(*statuses))
            ),
            "waf_challengeresponse": key_value_entries(*self.some(*statuses)),
        }

    def delivered_event(self, feed: str | None) -> dict:
        time_key = self.hot("timestamp", "timestamp", "data.timestamp", "Timestamp")
        channel = self.hot("1", "2", "")
        if feed == "encoder":
            return {
                time_key: iso_timestamp(self.moment(), self.hot("", "", "Z")),
                "severity": self.hot("E", "I", "e", None),
                "channel_arn": self.hot(
                    f"arn:cloud:encoder:r:9:channel:{channel}",
                    f"::::::{channel}",
                    "a:b",
                    None,
                ),
                "encoder_pipeline": self.one(0, "1", 300, None),
                "logger_name": self.one("mux", None),
                "message": self.one(
                    "lost 12 frames\r\nat 3", "lost 7 frames", "", None
                ),
            }
        if feed in ("encoder_metrics", "packager_metrics"):
            labels = [
                ("ChannelId", channel),
                ("Pipeline", self.one("0", "1")),
                ("Channel", self.hot("p1", "p1", "p2")),
            ]
            total = self.one(30.0, 30.5, "31", 29.0, -900.0, "n/a")
            values = {"sum": total, "count": self.one(1, 1, 1, 2, 0), "min": 1}
            names = (
                ("SourceFrameRate", None)
                if feed == "encoder_metrics"
                else ("ServedBytes", "TakenBytes", "Other")
            )
            return {
                time_key: self.one(int, str)(epoch_millis(self.moment())),
                "metric_name": self.hot(names[0], *names),
                "dimensions": self.one(
                    *[dict(self.sample(labels, 3))] * 6, dict(labels[2:]), {}, "x"
                ),
                "value": self.one(values, values, values, {"max": 4}, None),
                "unit": self.one("Count", None),
            }
        if feed in ("packager_egress", "packager_ingress"):
            return {
                time_key: iso_timestamp(self.moment()),
                self.one("requestId", "data.requestId"): self.one("q1", "q2", None),
                "channelId": self.hot("p1", "p2", "p3", None),
                "endpointId": self.one("e", None),
                "clientIp": self.client(),
                "statusCode": self.one(200, "404", "5", None),
                "sentBytes": self.one(2_000_000_000, "7", 2**31, 1.5),
                "receivedBytes": self.one(5, None),
                "processingTime": self.one(0.5, "0.25", "slow"),
            }
        request = {
            "requestId": self.request_id(),
            "country": self.one("US", "", None),
            "args": "a=%41+b",
        }
        return {
            time_key: epoch_millis(self.moment()),
            "action": self.one("BLOCK", "ALLOW", None),
            "httpRequest": request,
        }

    def gateway_event(self) -> dict:
        return {
            "timestamp": iso_timestamp(
                self.hot(0, self.moment()), self.hot("Z", "Z", "Z", "")
            ),
            "requestId": self.request_id() or self.one(None, "-", "null"),
            "accountName": self.hot("acme", "Acme", None),
            "routePath": self.hot("/v1", "/v2", "-"),
            "method": "GET",
            "url": self.one("HTTPS://Api.Example:8/x", "://", "/relative", None),
            "statusCode": self.hot(200, "429", 500, 99, -1),
            "durationMs": self.hot(5, -3, self.randrange(9000), 1.5),
            "userSub": self.one("u1", "u2", None),
            "clientIP": self.client(),
            "postalCode": self.one("01", "1", 1, " 1", "9", None),
            "hashmap_message": " ".join(
                self.some(
                    "took=3ms", "took: -1.5", "=", "a=b=c", "k=", "n=1e3", "plain"
                )
            ),
        }

    def ad_event(self) -> dict:
        creatives = [
            {
                "creativeUniqueId": self.hot("c1", "c2", "", None),
                "transcodedAdDuration": self.one(15.0, "30", None),
                "trackingEvents": self.one(
                    {}, {"start": self.some("u1", "u2", None), "end": "u3"}
                ),
            }
            for _ in range(self.randrange(4))
        ]
        avail = {
            "availId": self.hot("a", "b", None),
            "originAvailDuration": self.one(30.0, 0, None),
            "filledDuration": self.one(15.0, None),
            "creativeAds": creatives,
        }
        return {
            "eventTimestamp": iso_timestamp(
                self.moment(), self.hot("Z", "Z", "+02:00")
            ),
            "requestId": self.request_id(),
            "originId": self.one("o", None),
            "sessionId": self.hot("s1", "s2", None),
            "avail": self.one(avail, avail, avail, None),
        }

    def posted(self, batch_id: int) -> dict:
        table, transform = self.hot(
            ("api", ""),
            ("api", "spots"),
            ("ads", None),
            ("trial/a=b", "main"),
            (None, "x"),
        )
        make_event = (
            self.ad_event
            if table == "ads" or transform == "spots"
            else self.gateway_event
        )
        events = [make_event() for _ in range(self.randrange(8))] + self.hot(
            [], [], ["ping", None, [1]]
        )
        row = http_batch(
            batch_id,
            *events,
            table=table,
            transform=transform,
            received=self.one(0, DAY, -DAY),
        )
        return {
            **row,
            "body": self.one(*[row["body"]] * 12, None, "{}", row["body"][:-1]),
        }

    def syslog(self, index: int) -> dict:
        prefix = self.hot("", "", "<34>", "<192>") + self.one(
            "Dec 31", "February  30", "Feb 29", "jan 1", "May 05"
        )
        sender = f"h{index % 2} p{self.one('', '[7]', '[0]')}"
        line = f"{prefix} {self.one('23:59:60', '1:02:3.5')} {sender}: \"ü\"\tok\nmore"
        arrived_at = at(self.one(0, -61 * DAY))
        data = self.one(*[encoded(line)] * 9, None, "!!")
        return {
            "record_id": f"r{index}",
            "batch_id": self.hot(1, 2, 3),
            "arrived_at": arrived_at,
            "data": data,
        }

    def view(self, view_id: int) -> dict:
        start, end = self.hot(
            (-400 * DAY, 9000 * DAY), (self.moment(), self.moment()), (0, 0)
        )
        return {
            "view_id": view_id,
            "range_start": at(start),
            "range_end": at(end),
            "interval_seconds": self.one(7, 3600, 30 * DAY),
            "host": self.hot(None, self.some("a", "c", "All", "", None)),
            "waf_action": self.some("BLOCK", "ALLOW", "", None),
            "request_path": self.hot([], ["/it's", "/"], ["%"]),
            "user_agent": self.hot(["All"], [None], ["bot"]),
        }


def generate_skewed_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate skewed rows for every landing table, keyed by table name."""
    generator = SkewedDataGenerator(seed)
    feeds = [
        "waf",
        "encoder",
        "encoder_metrics",
        "packager_egress",
        "packager_ingress",
        "packager_metrics",
    ] * 6
    deliveries = [
        delivery(
            i,
            feed,
            *(generator.delivered_event(feed) for _ in range(60)),
            received=generator.one(0, DAY),
        )
        for i, feed in enumerate([*feeds, None, "", "unknown"])
    ]
    batches = [generator.posted(batch_id) for batch_id in range(120)]
    # The log panel has no tiebreaker after timestamp and request ID, so only exact duplicates may share both.
    raw_waf_rows = [generator.waf_row() for _ in range(700)]
    waf_log = list(
        {(row["timestamp"], row["request_id"]): row for row in raw_waf_rows}.values()
    )
    syslog = [generator.syslog(i) for i in range(80)]
    backups = [
        "\n".join(json.dumps(generator.delivered_event("waf")) for _ in range(30))
        for _ in range(4)
    ]
    return {
        "cdn_records": [
            generator.cdn(record_id)
            for record_id in generator.sample(range(-400, 400), 800)
        ],
        "waf_log": waf_log + generator.choices(waf_log, k=60),
        "deliveries": deliveries
        + [{**row, "delivery_id": 100 + row["delivery_id"]} for row in deliveries[:6]],
        "http_batches": batches
        + [{**row, "batch_id": 500 + row["batch_id"]} for row in batches[:30]],
        "syslog_records": syslog + syslog[:20],
        "waf_files": [
            {
                "file_path": path,
                "modified_at": at(0),
                "content": content.replace("\n", "\r\n\ncut {\n", 1),
            }
            for path, content in zip(
                ["b/1.log", "B/1.log", "a b%20.log", "_é/.x"], backups
            )
        ],
        "feed_routes": ROUTES,
        "locations": [
            {
                "entry_id": 3,
                "postal_code": "1",
                "city": None,
                "country": "US",
                "continent": "EU",
            },
            {
                "entry_id": 1,
                "postal_code": "1",
                "city": "Old",
                "country": "DE",
                "continent": "EU",
            },
            {
                "entry_id": 2,
                "postal_code": "01",
                "city": "Zero",
                "country": "US",
                "continent": "NA",
            },
        ],
        "asn_ranges": [
            {
                "ip_from": 10 << 24,
                "ip_to": (10 << 24) + 16_383,
                "asn": 1,
                "as_organization": None,
            },
            {
                "ip_from": (10 << 24) + 16_384,
                "ip_to": (10 << 24) + 16_384,
                "asn": 2,
                "as_organization": "Two",
            },
        ],
        "city_ranges": [
            {
                "ip_from": (10 << 24) + 2,
                "ip_to": (11 << 24) - 1,
                "country": "NA",
                "latitude": 1.5,
            }
        ],
        "dashboard_views": [generator.view(view_id) for view_id in range(16)],
    }
