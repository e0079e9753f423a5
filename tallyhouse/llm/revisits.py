"""Resolve "not modified" revisit records in a web archive to the content they refer to.

Follows the HTTP caching rules for freshening a stored response on a 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import case_when, holds, literal, is_in
from tallyhouse.llm.warc import header, with_canonical_url
from tallyhouse.operators.frames import assign, filter_without_pushdown
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.sources.scratch import materialise

# Headers a revisit must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = holds(
    f"warc_type = 'response' AND status = 200 AND NOT {holds('is_truncated')} AND payload IS NOT NULL"
)
_IS_REVISIT = holds(
    """(warc_type = 'revisit' AND endswith(profile, '/server-not-modified'))
    OR (warc_type IN ('revisit', 'response') AND status = 304)"""
)

# Join key that distinguishes responses even when their record ids are missing or reused.
_RESPONSE_KEY = (
    "concat_ws(':', xxhash64(target_uri, captured_at, headers, payload), record_id)"
)


def _join_latest_prior_response(captures_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest prior full response, as ``stored``. Skewed URLs are split into blocks."""
    stored_response = "if(is_full, struct(captured_at, record_id, response_key, etag, last_modified), NULL)"
    order_cols = ["captured_at", "is_full", "serial"]
    return with_preceding_aggregates(
        captures_df, "url", order_cols, stored=("max", stored_response)
    ).filter("NOT is_full")


def _parse_http_date(date_sql: str) -> str:
    """Return SQL that parses any of the three HTTP date formats to a timestamp, or null if the date is invalid."""
    replacements = {
        r"^\w+ (\w+) +(\d+) (\S+) (\d+)$": "$2 $1 $4 $3",
        r"^\w+, (\d+)[ -](\w+)[ -](\d+) (\S+) GMT$": "$1 $2 $3 $4",
        r" ([7-9]\d) ": " 19$1 ",
        r" (\d\d) ": " 20$1 ",
    }
    for pattern, replacement in replacements.items():
        date_sql = (
            f"regexp_replace({date_sql}, {literal(pattern)}, {literal(replacement)})"
        )
    return f"try_to_timestamp({date_sql} || 'Z', 'd MMM yyyy HH:mm:ssX')"


def _with_validation_outcome(revisits_df: DataFrame) -> DataFrame:
    """Add ``validator`` and ``outcome``, comparing ETags if both sides have one and Last-Modified dates otherwise."""
    validator = case_when(
        {
            "etag": "etag IS NOT NULL AND stored.etag IS NOT NULL",
            "last-modified": "last_modified IS NOT NULL AND stored.last_modified IS NOT NULL",
            "none": "stored IS NOT NULL AND etag IS NULL AND last_modified IS NULL",
        }
    )
    # A weak ETag matches a weak or strong stored ETag; a strong ETag only matches a strong one.
    validators_match = f"""CASE validator WHEN 'etag' THEN etag IN (stored.etag, 'W/' || stored.etag)
        WHEN 'last-modified' THEN last_modified = stored.last_modified
            OR {_parse_http_date("last_modified")} = {_parse_http_date("stored.last_modified")}
        ELSE validator <=> 'none' END"""
    outcome_conditions = {
        "unusable": "url = '' OR captured_at IS NULL",
        "no_earlier_response": "stored IS NULL",
        "unvalidated": "validator = 'none' AND coalesce(stored.etag, stored.last_modified) IS NOT NULL",
        "resolved": validators_match,
    }
    return assign(
        assign(revisits_df, validator=validator),
        outcome=case_when(outcome_conditions, "validator_mismatch"),
    )


def _merge_headers(revisits_df: DataFrame) -> DataFrame:
    """Upsert the revisit's updatable headers into the stored headers, replacing all values for each header name."""
    connection_values = (
        "filter(headers, field -> lower(field.name) = 'connection').value"
    )
    hop_by_hop_df = assign(
        revisits_df,
        hop_by_hop=f"split(lower(array_join({connection_values}, ',')), ' *, *')",
    )
    is_protected = f"{is_in('lower(field.name)', PROTECTED_HEADERS)} OR array_contains(hop_by_hop, lower(field.name))"
    updates_df = assign(
        hop_by_hop_df,
        updates=f"coalesce(filter(headers, field -> NOT ({is_protected})), array())",
    )
    is_updated = "exists(updates, update -> lower(update.name) <=> lower(field.name))"
    merged_headers = f"filter(coalesce(stored_headers, array()), field -> NOT {is_updated}) || updates"
    return assign(
        updates_df, headers=f"if(outcome = 'resolved', {merged_headers}, NULL)"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each not-modified revisit with the payload and updated headers of the response it revalidates.

    ``records`` has the schema of :func:`tallyhouse.llm.warc.parse_records`. Each revisit is joined by canonical URL to
    the latest complete 200 response captured strictly before it, with ties broken by highest record id. It is resolved
    if their validators match or neither has any. There is no fallback to older responses. Matching shuffles only
    metadata; payloads are shuffled once, in the final join.

    Returns one row per revisit: ``record_id``, ``url``, ``captured_at``, ``outcome``, ``validator``, ``response_id``,
    ``response_captured_at`` and, if resolved, ``headers`` and ``payload`` (no size limit). The outcome is ``resolved``,
    ``validator_mismatch``, ``unvalidated`` (only the response has validators), ``no_earlier_response`` or
    ``unusable`` (missing URL or timestamp). Responses with a missing URL, timestamp or payload are never matched, and
    null headers are treated as empty. Duplicate revisits each produce a row; duplicate responses do not fan out the
    join. Extra columns are ignored, and empty input returns no rows.
    """
    flagged_df = records.selectExpr(
        "record_id",
        "target_uri",
        "captured_at",
        "headers",
        "payload",
        f"{_IS_FULL_RESPONSE} AS is_full",
        f"{_IS_REVISIT} AS is_revisit",
    )
    candidates_df = filter_without_pushdown(
        flagged_df, "is_revisit OR (is_full AND captured_at IS NOT NULL)"
    )
    captures_df = with_canonical_url(candidates_df).selectExpr(
        "coalesce(url, '') AS url",
        "captured_at",
        "is_full",
        "monotonically_increasing_id() AS serial",
        f"{header('headers', 'etag')} AS etag",
        f"{header('headers', 'last-modified')} AS last_modified",
        f"if(is_full, {_RESPONSE_KEY}, NULL) AS response_key",
        "record_id",
        "if(is_full, NULL, headers) AS headers",
    )
    matched_df = _with_validation_outcome(
        _join_latest_prior_response(materialise(captures_df, "captures"))
    ).selectExpr(
        "record_id",
        "nullif(url, '') AS url",
        "captured_at",
        "outcome",
        "if(outcome = 'unusable', NULL, validator) AS validator",
        "if(outcome = 'unusable', NULL, stored.record_id) AS response_id",
        "if(outcome = 'unusable', NULL, stored.captured_at) AS response_captured_at",
        "headers",
        "if(outcome = 'resolved', stored.response_key, NULL) AS response_key",
        "serial",
    )
    responses_df = filter_without_pushdown(flagged_df, "is_full").selectExpr(
        f"{_RESPONSE_KEY} AS response_key", "headers AS stored_headers", "payload"
    )
    enriched_df = salted_lookup(
        materialise(matched_df, "revisits"),
        responses_df,
        "response_key",
        "serial",
        repeats=True,
    )
    return _merge_headers(enriched_df).select(
        *matched_df.drop("response_key", "serial").columns, "payload"
    )
