"""WARC record parsing and URL canonicalisation."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, map_lookup
from tallyhouse.operators.frames import assign

_DEFAULT_PORTS = {"http": "80", "https": "443"}

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Captures the scheme, host, port, path and query, but not the credentials or fragment.
_URL_PATTERN = r"^\s*+([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]+)(?::0*([0-9]*))?([^?#]*)(?:\?([^#]*))?"

# Hex digits of a percent-encoded unreserved character (a letter, digit, "-", ".", "_" or "~"), which needs no escaping.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"

_BLANK_LINE = literal("\r\n\r\n")


def header(headers: str, name: str) -> str:
    """Build SQL for the first non-empty value of a header, matching its name case-insensitively."""
    return f"get(filter({headers}, field -> lower(field.name) = '{name}' AND field.value != ''), 0).value"


def _fields(header_block: str) -> str:
    """Build SQL that parses a header block into names and values, skipping the first line and joining folded lines."""
    lines_expr = f"split(regexp_replace({header_block}, {literal(r'\r\n[ \t]+')}, ' '), {literal(r'\r\n')})"
    return f"""transform(filter({lines_expr}, (line, number) -> number > 0 AND contains(line, ':')), line ->
        struct(substring_index(line, ':', 1) AS name, btrim(substring(line, instr(line, ':') + 1), ' \t') AS value))"""


def _warc_field(name: str) -> str:
    """Build SQL that extracts a named WARC header field. Values are assumed to contain no whitespace."""
    return f"nullif(regexp_extract(warc_head, {literal(rf'\n(?i:{name}):(?:\r\n)?[ \t]*(\S*)')}), '')"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds one uncompressed WARC record per row as bytes or text.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile`` and ``is_truncated``, plus the
    HTTP message's ``status``, ``headers`` (a list of ``name`` and ``value``) and ``payload`` (bytes, as stored).
    Missing or malformed fields are null. A record shorter than its declared length is marked as truncated.
    """
    headers_df = raw_df.selectExpr(
        "binary(record) AS record",
        f"substring_index(string(record), {_BLANK_LINE}, 2) AS heads",
    )
    blocks_df = assign(
        headers_df, warc_head=f"substring_index(heads, {_BLANK_LINE}, 1)"
    ).selectExpr(
        "record",
        "warc_head",
        f"split_part(heads, {_BLANK_LINE}, 2) AS http_head",
        "octet_length(warc_head) + 4 AS block_start",
        "octet_length(heads) + 4 AS payload_start",
    )
    content_length_expr = f"bigint(try_cast({_warc_field('content-length')} AS int))"
    with_offsets_df = assign(
        blocks_df,
        block_end=f"coalesce(block_start + {content_length_expr}, length(record))",
    )
    return with_offsets_df.selectExpr(
        f"{_warc_field('warc-record-id')} AS record_id",
        f"lower({_warc_field('warc-type')}) AS warc_type",
        f"btrim({_warc_field('warc-target-uri')}, '<>') AS target_uri",
        f"try_cast({_warc_field('warc-date')} AS timestamp) AS captured_at",
        f"{_warc_field('warc-profile')} AS profile",
        f"{_warc_field('warc-truncated')} IS NOT NULL OR block_end > length(record) AS is_truncated",
        f"try_cast(regexp_extract(http_head, {literal(r'^HTTP/\S+ +([0-9]{3})')}) AS int) AS status",
        f"{_fields('http_head')} AS headers",
        "substring(record, payload_start + 1, int(least(block_end, length(record)) - payload_start)) AS payload",
    )


def _normalise_percent_encoding(text: str) -> str:
    """Build SQL that decodes percent-encoded unreserved characters and upper-cases the remaining escapes."""
    normalised_expr = f"""array_join(transform(split({text}, '%'), (piece, number) -> CASE
        WHEN number = 0 THEN piece
        WHEN piece RLIKE {literal(_UNRESERVED_ESCAPE_PATTERN)} THEN string(unhex(left(piece, 2))) || substring(piece, 3)
        WHEN piece RLIKE '^[0-9A-Fa-f]{{2}}' THEN '%' || upper(left(piece, 2)) || substring(piece, 3)
        ELSE '%' || piece END), '')"""
    return f"if(contains({text}, '%'), {normalised_expr}, {text})"


def _remove_dot_segments(path: str) -> str:
    segments_expr = f"split(substring(regexp_replace({path}, {literal(r'(/\.\.?)$')}, '$1/'), 2), '/')"
    resolved_expr = f"""aggregate({segments_expr}, cast(array() AS array<string>), (kept, segment) -> CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
        ELSE array_append(kept, segment) END, kept -> '/' || array_join(kept, '/'))"""
    return f"if(startswith({path}, '/') AND NOT contains({path}, '/.'), {path}, {resolved_expr})"


def with_canonical_url(records: DataFrame) -> DataFrame:
    """Set ``url`` to the canonical form of ``target_uri``, or null if the URI is not absolute.

    The scheme and host are lower-cased. Credentials, default ports, dot segments, unnecessary escapes, tracking
    parameters and the fragment are removed, and the remaining parameters are sorted. No other equivalence is assumed:
    ``http`` and ``https`` URLs stay distinct, as do hosts with and without ``www``.
    """
    normalised_df = assign(
        records, url=_normalise_percent_encoding("rtrim(target_uri)")
    )
    component_names = ("scheme", "host", "port", "path", "query")
    component_exprs = ", ".join(
        f"regexp_extract(url, {literal(_URL_PATTERN)}, {group}) AS {name}"
        for group, name in enumerate(component_names, 1)
    )
    query_params_expr = f"filter(split(url.query, '&'), pair -> pair != '' AND pair NOT RLIKE '{_TRACKING_PARAM_PATTERN}')"
    canonical_expr = f"""concat(
        lower(nullif(url.scheme, '')), '://', lower(rtrim('.', url.host)),
        coalesce(':' || nullif(nullif(url.port, ''), {map_lookup("lower(url.scheme)", _DEFAULT_PORTS)}), ''),
        {_remove_dot_segments("url.path")},
        regexp_replace(array_join(sort_array({query_params_expr}), '&'), '^(?=.)', '?'))"""
    # The explode generator makes Spark parse the URL once, instead of once per reference to a component.
    return assign(
        assign(normalised_df, url=f"explode(array(struct({component_exprs})))"),
        url=canonical_expr,
    )
