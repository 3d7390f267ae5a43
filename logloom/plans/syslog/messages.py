"""Syslog message analysis: per-program activity and template mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.syslog import MONTHS, syslog_rule
from logloom.functions.sql import literal, literals
from logloom.functions.times import DAY, HOUR, utc_date
from logloom.operators.frames import summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.operators.processing import OK, process_records
from logloom.operators.ranking import with_percent_of_total
from logloom.plans.logs import Logs
from logloom.storage.folders import materialize

WILDCARD = "<*>"

_WHITESPACE_PATTERN = literal(r"\s+")
# Matches a token containing a digit. An optional "key=" prefix is captured so that it can be preserved.
_VARIABLE_TOKEN_PATTERN = literal(r"(?<!\S)((?:[A-Za-z_]+=)?+)[^\s0-9]*+[0-9]\S*")


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse syslog records into fields, dropping records that fail to parse."""
    return process_records(records, syslog_rule).filter(f"result = '{OK}'")


def program_activity(messages: DataFrame) -> DataFrame:
    """Count messages and distinct processes per hour, host and program, deduplicating retried records.

    Syslog timestamps have no year, so the arrival year is used, or the previous year for December messages
    that arrive in January. An invalid date yields a null ``bucket``.
    """
    parts_df = with_columns(
        messages,
        words=f"split(timestamp, {_WHITESPACE_PATTERN})",
        arrival=utc_date("arrived_at"),
    )
    months = literals(month[:3] for month in MONTHS)
    parts_df = with_columns(
        parts_df, month=f"int(array_position(array({months}), left(timestamp, 3)))"
    )
    year_expr = "year(arrival) - int(month = 12 AND month(arrival) = 1)"
    date_expr = f"try_cast(concat_ws('-', {year_expr}, month, words[1]) AS DATE)"
    bucket_expr = f"timestamp_seconds(unix_date({date_expr}) * {DAY}L + int(substring_index(words[2], ':', 1)) * {HOUR})"
    deduped_df = parts_df.selectExpr(
        "record_id", f"{bucket_expr} AS bucket", "hostname", "program", "processid"
    ).distinct()
    group_keys = ["bucket", "hostname", "program"]
    return summarize(
        deduped_df,
        group_keys,
        messages="count(*)",
        processes="count(DISTINCT processid)",
    )


def normalize_message(message: str) -> str:
    """Build a SQL expression that masks tokens containing a digit with a wildcard and normalizes whitespace."""
    return f"trim(regexp_replace(regexp_replace({message}, {_VARIABLE_TOKEN_PATTERN}, '$1{WILDCARD}'), {_WHITESPACE_PATTERN}, ' '))"


def learn_templates(
    shapes: DataFrame, max_variants: int = 5, min_token_share: float = 0.2
) -> DataFrame:
    """Infer a ``template`` for each ``(program, shape)``, given its ``messages`` count.

    A shape is a normalized message. A slot is a token position among a program's shapes with the same length
    and first token (or second token, for the first position). A slot with more than ``max_variants`` distinct
    tokens is treated as a parameter, such as a user name. Its tokens are replaced with wildcards, except those
    that occur in at least ``min_token_share`` of the slot's messages.
    """
    keyed_df = with_columns(shapes, shape_id="md5(concat(program, ' ', shape))")
    tokens = with_columns(keyed_df, words="split(shape, ' ')")
    tokens = tokens.selectExpr("*", "posexplode(words) AS (place, word)").selectExpr(
        "shape_id",
        "messages",
        "place",
        "word",
        "struct(program, size(words) AS length, get(words, int(place = 0)) AS lead, place) AS slot",
    )
    token_counts = summarize(tokens, ["slot", "word"], uses="sum(messages)")
    slot_stats = summarize(
        token_counts, ["slot"], variants="count(*)", slot_uses="sum(uses)"
    )
    constants = lookup_join(
        token_counts, materialize(slot_stats), ["slot"], "inner"
    ).filter(f"variants <= {max_variants} OR uses >= {min_token_share} * slot_uses")
    classified_df = lookup_join(
        tokens,
        materialize(constants.selectExpr("slot", "word", "word AS constant")),
        ["slot", "word"],
    )
    # This collect_list is bounded by the number of tokens in a single message.
    sorted_tokens_expr = f"sort_array(collect_list(struct(place, coalesce(constant, '{WILDCARD}') AS word))).word"
    templates = summarize(
        classified_df, ["shape_id"], template=f"array_join({sorted_tokens_expr}, ' ')"
    )
    return keyed_df.join(templates, "shape_id").drop("shape_id")


def assign_templates(messages: DataFrame, rare_percent: float = 0.5) -> DataFrame:
    """Deduplicate records and add each one's template, the template's count and percentage, and a ``rare`` flag."""
    deduped_df = messages.selectExpr(
        "record_id", "hostname", "program", "message"
    ).distinct()
    normalized_df = materialize(
        with_columns(deduped_df, shape=normalize_message("message"))
    )
    shapes = materialize(
        summarize(normalized_df, ["program", "shape"], messages="count(*)")
    )
    templates = materialize(learn_templates(shapes))
    counts = with_percent_of_total(
        summarize(templates, ["template"], template_messages="sum(messages)"),
        "template_messages",
    )
    enriched_df = lookup_join(
        lookup_join(normalized_df, templates, ["program", "shape"], "inner"),
        materialize(counts),
        ["template"],
        "inner",
    )
    return enriched_df.selectExpr(
        "record_id",
        "hostname",
        "program",
        "message",
        "md5(template) AS template_id",
        "template",
        "template_messages",
        "percent AS template_percent",
        f"percent < {rare_percent} AS rare",
    )


def syslog_program_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syslog messages per hour, host and program."""
    return program_activity(
        parse_messages(Logs(spark, data_dir).table("syslog_records"))
    )


def syslog_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from syslog messages and flag messages with a rare template."""
    return assign_templates(
        parse_messages(Logs(spark, data_dir).table("syslog_records"))
    )
