"""Detect credentials in text, including multi-part ones that are only sensitive in combination. Uses no UDFs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, map_lookup, is_in
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.sources.scratch import materialise

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"


class Detector(NamedTuple):
    """A regex whose single capture group is the span and must end the match. Texts with none of the ``cues`` are skipped."""

    kind: str
    role: str
    pattern: str
    cues: tuple[str, ...] = ("",)
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"

# Always reported, regardless of context.
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", ("AKIA",)),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
)

# Reported only near a complementary part: a secret requires an identifier or endpoint, and vice versa.
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|[_ ]id)?|login|account(?:_?name)?|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("account", IDENTIFIER, r"://([^\s/:@]++)(?=(?::[^\s/@]*+)?@)", ("://",)),
    Detector(
        "endpoint",
        ENDPOINT,
        r"""://(?:[^\s/@]*+@)?(\w[\w.-]*(?::[0-9]+)?(?:/[^\s"'?#]*)?)""",
        ("://",),
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(\w[\w.-]*+(?::[0-9]+)?)(?!:/)",
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("password", SECRET, r"://[^\s/:@]*+:([^\s/@]++)(?=@)", ("://",)),
    Detector(
        "password",
        SECRET,
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT_PATTERN}([^\s"',;&]+)""",
        _ASSIGNMENT_OPERATORS,
        3,
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{20}})"
        rf"(?={_KEY_CHAR_CLASS}*[0-9])(?={_KEY_CHAR_CLASS}*[A-Z])(?={_KEY_CHAR_CLASS}*[a-z])({_KEY_CHAR_CLASS}+=*)",
    ),
)

# A blank line or an INI-style [section] header starts a new scope.
_SCOPE_BREAK_DETECTOR = Detector(
    "break", SCOPE_BREAK, r"(\n)(?=[\x20\t\r]*+(?:\n|\[[^\]\n]++\]))", ("\n",)
)

_DETECTORS = (*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_BREAK_DETECTOR)


def _has_role(role: str) -> str:
    return is_in(
        "detector",
        (index for index, detector in enumerate(_DETECTORS) if detector.role == role),
    )


def _matches_sql(detector: Detector) -> str:
    """Return SQL for a detector's matches. Spark exposes no offsets, so each end is a delta from the previous end."""
    pattern = literal(detector.pattern)
    has_cue = " OR ".join(f"contains(text, {literal(cue)})" for cue in detector.cues)
    substring_exprs = [
        f"split(text, {pattern})",
        *(f"regexp_extract_all(text, {pattern}, {group})" for group in (0, 1)),
    ]
    gap_lengths, match_lengths, span_lengths = (
        f"transform({expr}, piece -> length(piece))" for expr in substring_exprs
    )
    offset_deltas = f"zip_with({gap_lengths}, {match_lengths}, (gap, whole) -> struct(gap + whole AS advance, whole))"
    matches = f"""transform(
        zip_with({offset_deltas}, {span_lengths}, (step, size) -> struct(step.advance, step.whole, size)),
        (match, ordinal) -> struct(
            {_DETECTORS.index(detector)} AS detector, ordinal, match.advance, match.whole, match.size))"""
    return f"if(({has_cue}) AND text RLIKE {pattern}, filter({matches}, match -> match.size IS NOT NULL), array())"


def _locate_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate part with its offsets and scope, dropping weak parts contained in another part."""
    matches_df = scanned_df.selectExpr("row", "inline(matches)").repartition("row")
    offsets_df = matches_df.selectExpr(
        "*", "sum(advance) OVER (PARTITION BY row, detector ORDER BY ordinal) AS end"
    )
    min_length = map_lookup(
        "detector",
        {index: detector.shortest for index, detector in enumerate(_DETECTORS)},
    )
    parts_df = offsets_df.filter(f"size >= {min_length}").selectExpr(
        "row", "detector", "end - size AS start", "end", "end - whole AS match_start"
    )
    preceding_window = "OVER (PARTITION BY row ORDER BY start, detector ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    scoped_df = parts_df.selectExpr(
        "*",
        f"count_if({_has_role(SCOPE_BREAK)}) {preceding_window} AS scope",
        f"end <= coalesce(max(end) {preceding_window}, 0) AS is_covered",
        f"detector < {len(STRONG_DETECTORS)} AS is_strong",
        f"{_has_role(SECRET)} AS is_secret",
    )
    return scoped_df.filter(
        f"NOT {_has_role(SCOPE_BREAK)} AND (is_strong OR NOT is_covered)"
    ).drop("is_covered")


def _find_paired_weak_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak parts that have a complementary part in the same scope within ``reach`` characters.

    This is a range join with bins of ``reach`` characters. The parts overlapping each bin are pre-aggregated to their
    minimum start and maximum end, which is lossless because a candidate's interval is wider than any gap within a bin.
    """
    binned_df = parts_df.selectExpr(
        "*", f"explode(sequence(start DIV {reach}, end DIV {reach})) AS cell"
    )
    bin_bounds_df = aggregate_by(
        binned_df,
        "row, scope, is_secret, cell",
        "min(start) AS first",
        "max(end) AS last",
    )
    probes_df = parts_df.filter("NOT is_strong").selectExpr(
        "*", f"explode(sequence(start DIV {reach} - 1, end DIV {reach} + 1)) AS cell"
    )
    joined_df = probes_df.join(
        assign(bin_bounds_df, is_secret="NOT is_secret"),
        ["row", "scope", "is_secret", "cell"],
    )
    return (
        joined_df.filter(f"first <= end + {reach} AND last >= start - {reach}")
        .select(*parts_df.columns)
        .distinct()
    )


def scan_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Find credential spans in the full text of each document.

    Each detector finds its leftmost, non-overlapping matches. Matches from ``STRONG_DETECTORS`` are always reported.
    Matches from ``WEAK_DETECTORS``, such as a username, host or random-looking token, are reported only when a
    complementary part is within ``reach`` characters in the same paragraph or config section. Only offsets are shuffled.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` (in code points,
    exclusive), ``is_strong`` and ``match_start``, sorted by start and then by detector order. A span covers only the
    value; the full match also includes its prefix, such as ``token=``. Null or empty text has no spans. Rows with null
    or duplicate ids are scanned independently, extra columns are ignored, and empty input returns no rows.
    """
    if reach < 1:
        raise ValueError("The reach must be at least one character")
    strong_sql, weak_sql = (
        f"concat({', '.join(map(_matches_sql, detectors))})"
        for detectors in (STRONG_DETECTORS, WEAK_DETECTORS)
    )
    weak_with_breaks_sql = f"transform(array({weak_sql}), weak -> if(size(weak) > 0, weak || {_matches_sql(_SCOPE_BREAK_DETECTOR)}, weak))[0]"
    scanned_df = materialise(
        docs.select("doc_id", F.col("text").cast("string")).selectExpr(
            "doc_id",
            "monotonically_increasing_id() AS row",
            f"{strong_sql} || {weak_with_breaks_sql} AS matches",
        ),
        "matches",
    )
    parts_df = materialise(_locate_candidates(scanned_df), "parts")
    kind_sql = map_lookup(
        "part.detector",
        {index: detector.kind for index, detector in enumerate(_DETECTORS)},
    )
    spans_df = aggregate_by(
        stack(parts_df.filter("is_strong"), _find_paired_weak_parts(parts_df, reach)),
        "row",
        f"""transform(sort_array(collect_list(struct(start, detector, end, is_strong, match_start))),
            part -> struct({kind_sql} AS kind, part.start, part.end, part.is_strong, part.match_start)) AS spans""",
    )
    return scanned_df.join(spans_df, "row", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )
