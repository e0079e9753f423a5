"""Second opinions in plain SQL.

Most tables have a ``.sql`` file beside their code that states the same result in the most direct way,
in DuckDB's dialect, with no regard for scale. The tests compare the two. A statement may read any other
by name, as well as ``typed_<extract>`` and ``clean_<extract>``, which are generated from the schemas.
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

from tallyhouse.functions.casts import FALSE_STRINGS, TRUE_STRINGS
from tallyhouse.functions.sql import literal
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.staging import Extract, ColumnKind, get_default_value

_PACKAGE_DIR = Path(__file__).parent.parent

_TEXT_SQL = "nullif(trim(@, ' '), '')"
_NUMERIC_TEXT_SQL = f"replace({_TEXT_SQL}, ',', '')"
_NUMBER_SQL = rf"""CASE WHEN regexp_full_match({_NUMERIC_TEXT_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN try_cast(round(try_cast({_NUMERIC_TEXT_SQL} AS decimal(38,16)), 4) AS decimal(18,4))::decimal(20,4) END"""
_CASTS = {
    ColumnKind.TEXT: _TEXT_SQL,
    ColumnKind.CODE: f"upper({_TEXT_SQL})",
    ColumnKind.NUMBER: _NUMBER_SQL,
    ColumnKind.INTEGER: f"try_cast(round({_NUMBER_SQL}) AS integer)",
    ColumnKind.DAY: rf"CASE WHEN regexp_full_match({_TEXT_SQL}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({_TEXT_SQL} AS date) END",
    ColumnKind.PERIOD: rf"CASE WHEN regexp_full_match({_TEXT_SQL}, '\d{{4}}-\d\d?') THEN try_cast({_TEXT_SQL} || '-1' AS date) END",
    ColumnKind.FLAG: f"""CASE WHEN lower({_TEXT_SQL}) IN {TRUE_STRINGS} THEN true
        WHEN lower({_TEXT_SQL}) IN {FALSE_STRINGS} THEN false END""",
}


def _staged(extract: Extract, conformed: bool) -> str:
    def value(text: str, name: str, kind: ColumnKind | Mapping[str, ColumnKind]) -> str:
        if not isinstance(kind, ColumnKind):
            fields = ", ".join(
                f"{field} := {value(f'entry.{field}', field, of)}"
                for field, of in kind.items()
            )
            return f"[struct_pack({fields}) FOR entry IN {text}]"
        typed = _CASTS[kind].replace("@", text)
        default = get_default_value(name, kind)
        return (
            f"coalesce({typed}, {literal(default)})"
            if conformed and default is not None
            else typed
        )

    columns = ",\n".join(
        f"{value(f'raw.{name}', name, kind)} AS {name}"
        for name, kind in extract.columns.items()
    )
    return f"SELECT {columns}\nFROM (SELECT {'DISTINCT' if conformed else ''} * FROM {extract.name}) raw"


class SqlStatementRegistry(Mapping[str, str]):
    """The library's statements by name, together with those in any further folders."""

    def __init__(self, *folders: Path) -> None:
        self._sql = {
            path.stem: path.read_text("utf-8")
            for root in (_PACKAGE_DIR, *folders)
            for path in root.rglob("*.sql")
        }
        for extract in EXTRACTS:
            self._sql[f"typed_{extract.name}"] = _staged(extract, conformed=False)
            self._sql[f"clean_{extract.name}"] = _staged(extract, conformed=True)

    def __getitem__(self, name: str) -> str:
        return self._sql[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._sql)

    def __len__(self) -> int:
        return len(self._sql)

    def inputs(self, name: str) -> list[str]:
        """The statements that this one needs, each after those that it needs itself."""
        read = [
            word
            for word in re.findall(r"(?:FROM|JOIN)\s+(\w+)", self[name])
            if word in self and word != name
        ]
        return list(
            dict.fromkeys(
                step for source in read for step in [*self.inputs(source), source]
            )
        )

    def standalone(self, name: str) -> str:
        """The statement with all that it needs, so that it reads only the raw extracts."""
        steps = ",\n".join(
            f"{step} AS MATERIALIZED (\n{self[step]}\n)"
            for step in [*self.inputs(name), name]
        )
        return f"WITH {steps}\nSELECT * FROM {name}"
