"""WAF threat analysis: rule hits, challenge outcomes, block spikes and attack clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.entries import lookup_entry
from logloom.functions.sql import literal
from logloom.functions.times import DAY, HOUR, time_bucket, utc_date
from logloom.operators.frames import summarize, with_columns
from logloom.operators.graph import connected_components
from logloom.operators.lookup import lookup_join
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.storage.folders import materialize

IS_BLOCKED = "waf_action <=> 'BLOCK'"

# Maps each role a rule can have in a log row to the array expression listing those rules.
RULE_ROLES = {
    "terminating": "array(waf_terminatingruleid)",
    "non_terminating": "waf_nonterminatingmatchingrules",
    "rate_based": "waf_ratebasedrulelist",
    "group": "waf_rulegrouplist",
    "excluded": "waf_excludedrules",
}


def rule_hits(log: DataFrame) -> DataFrame:
    """Count requests, blocked requests and distinct clients per web ACL, role and rule."""
    roles = ", ".join(f"{literal(role)}, {rules}" for role, rules in RULE_ROLES.items())
    hits = log.selectExpr(
        "*", f"stack({len(RULE_ROLES)}, {roles}) AS (role, rules)"
    ).selectExpr("*", "explode(array_distinct(rules)) AS rule")
    return summarize(
        hits.filter("rule IS NOT NULL"),
        ["waf_webaclid", "role", "rule"],
        requests="count(*)",
        blocked=f"count_if({IS_BLOCKED})",
        client_count="count(DISTINCT client_ip)",
    )


def challenge_outcomes(log: DataFrame) -> DataFrame:
    """Count challenges and distinct clients per day, kind and status, with each status's share of its day and kind."""
    responses = log.selectExpr(
        "*",
        "stack(2, 'captcha', waf_captcharesponse, 'challenge', waf_challengeresponse) AS (kind, response)",
    )
    outcomes = summarize(
        responses.filter("size(response) > 0"),
        [
            f"{utc_date('timestamp')} AS event_date",
            "kind",
            f"{lookup_entry('response', 'status')} AS status",
        ],
        tests="count(*)",
        client_count="count(DISTINCT client_ip)",
    )
    share_expr = "tests / sum(tests) OVER (PARTITION BY event_date, kind) AS share"
    return outcomes.selectExpr(
        "event_date", "kind", "status", "tests", share_expr, "client_count"
    )


def block_spikes(log: DataFrame) -> DataFrame:
    """Compare each web ACL's hourly blocks with its mean over the previous 24 hours, and report the top client."""
    per_client = summarize(
        log.filter(IS_BLOCKED),
        ["waf_webaclid", f"{time_bucket('timestamp', HOUR)} AS bucket", "client_ip"],
        blocked="count(*)",
    )
    hourly = summarize(
        per_client,
        ["waf_webaclid", "bucket"],
        blocked="sum(blocked)",
        top_client_ip="min_by(client_ip, struct(-blocked, client_ip)) FILTER (WHERE client_ip IS NOT NULL)",
    )
    trailing_window = f"PARTITION BY waf_webaclid ORDER BY unix_seconds(bucket) RANGE BETWEEN {DAY} PRECEDING AND 1 PRECEDING"
    with_baseline = with_columns(
        hourly, baseline=f"coalesce(sum(blocked) OVER ({trailing_window}), 0) / 24"
    )
    return with_baseline.selectExpr(
        "waf_webaclid",
        "bucket",
        "blocked",
        "baseline",
        "try_divide(blocked, baseline) AS ratio",
        "top_client_ip",
    )


def attack_clusters(log: DataFrame) -> DataFrame:
    """Assign each blocked IP to a cluster of IPs that are transitively connected by shared fingerprints.

    This avoids generating IP pairs. Graph nodes are fingerprints, each with an edge to the minimum fingerprint
    of every IP that used it, so a botnet sharing one fingerprint is a single node.
    """
    fingerprint_expr = (
        "if(waf_ja3_fingerprint != '', waf_ja3_fingerprint, NULL) AS fingerprint"
    )
    blocked_requests = log.filter(f"{IS_BLOCKED} AND client_ip IS NOT NULL")
    ip_fingerprints = materialize(
        summarize(blocked_requests, ["client_ip", fingerprint_expr], blocked="count(*)")
    )
    clients = materialize(
        summarize(
            ip_fingerprints,
            ["client_ip"],
            blocked="sum(blocked)",
            node="min(fingerprint)",
        )
    )
    edges = ip_fingerprints.join(clients, "client_ip").selectExpr(
        "fingerprint AS a", "node AS b"
    )

    joined = lookup_join(
        clients.filter("node IS NOT NULL"),
        materialize(connected_components(edges)),
        ["node"],
    )
    members = joined.selectExpr(
        "client_ip", "blocked", "coalesce(component, node) AS component"
    )
    clusters = summarize(
        members,
        ["component"],
        cluster_id="min(client_ip)",
        cluster_size="count(*)",
        cluster_blocked="sum(blocked)",
    )
    clustered = lookup_join(
        members, materialize(clusters), ["component"], "inner"
    ).selectExpr(
        "client_ip", "cluster_id", "cluster_size", "blocked", "cluster_blocked"
    )
    singletons = clients.filter("node IS NULL").selectExpr(
        "client_ip", "client_ip", "1L", "blocked", "blocked"
    )
    return clustered.union(singletons)


def waf_rule_hits(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count requests and clients for each WAF rule and role."""
    return rule_hits(Logs(spark, data_dir, period).table("waf_log"))


def waf_challenge_outcomes(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Summarize CAPTCHA and silent challenge outcomes by day."""
    return challenge_outcomes(Logs(spark, data_dir, period).table("waf_log"))


def waf_block_spikes(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare hourly block counts with a trailing 24-hour baseline to help detect attacks."""
    return block_spikes(Logs(spark, data_dir, period).table("waf_log"))


def waf_attack_clusters(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Group blocked IPs into attack campaigns by shared TLS fingerprints."""
    return attack_clusters(Logs(spark, data_dir, period).table("waf_log"))
