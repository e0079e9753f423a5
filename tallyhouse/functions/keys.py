"""Deterministic hash keys, so fact and dimension tables can be built independently and joined later."""

from collections.abc import Iterable

from tallyhouse.functions.sql import quoted

UNASSIGNED = "UNASSIGNED"

# Recorded in the load audit so that hashes from different algorithm versions are never compared.
ROW_HASH_RULE = "md5-json-array-trimmed-v1"


def coalesce_unassigned(expression: str) -> str:
    return f"coalesce({expression}, '{UNASSIGNED}')"


def hash_key(expression: str) -> str:
    """Return the MD5 hash of a code or ISO date. Null maps to the key of the unassigned dimension member."""
    return f"md5({coalesce_unassigned(f'string({expression})')})"


def row_hash(columns: Iterable[str]) -> str:
    """Return the MD5 hash of a raw row's trimmed values as a JSON array. Nulls and empty strings hash differently."""
    values = ", ".join(
        f"coalesce(trim({quoted(column)}), '<NULL>')" for column in columns
    )
    return f"md5(to_json(array({values})))"


def hash_bucket(expression: str, num_buckets: int) -> str:
    """Hash a string to a deterministic, pseudo-random bucket in ``[0, num_buckets)``."""
    return f"bigint(conv(left(md5({expression}), 8), 16, 10)) % {num_buckets}"
