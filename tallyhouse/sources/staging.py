"""Convert raw string extracts into typed and conformed rows.

*Typed* rows have every value safely cast; no rows are dropped and nulls are preserved.
*Conformed* rows are typed and deduplicated, with nulls replaced by defaults.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions import casts
from tallyhouse.functions.keys import UNASSIGNED
from tallyhouse.functions.sql import literal, names

LINEAGE_COLUMNS = ("_row_hash", "_ingested_at", "_source_file")

_DUPLICATE_COUNT_COLUMN = "_copies"


class ColumnKind(Enum):
    """The logical type of a raw string column."""

    TEXT = "text"
    CODE = "code"
    NUMBER = "number"
    INTEGER = "integer"
    DAY = "day"
    PERIOD = "period"
    FLAG = "flag"


# A column is either a scalar of one kind or an array of structs with their own fields.
Columns = Mapping[str, ColumnKind | Mapping[str, ColumnKind]]

CASTS = {
    ColumnKind.TEXT: casts.to_text,
    ColumnKind.CODE: casts.to_code,
    ColumnKind.NUMBER: casts.to_number,
    ColumnKind.INTEGER: casts.to_integer,
    ColumnKind.DAY: casts.to_day,
    ColumnKind.PERIOD: casts.to_period,
    ColumnKind.FLAG: casts.to_flag,
}
_DEFAULT_BY_KIND = {ColumnKind.NUMBER: 0, ColumnKind.FLAG: False}
_DEFAULT_BY_NAME = {
    "currency": "UNKNOWN",
    "currency_code": "UNKNOWN",
    "customer_id": UNASSIGNED,
    "vendor_id": UNASSIGNED,
    "department_id": UNASSIGNED,
    "region_id": UNASSIGNED,
    "account_code": UNASSIGNED,
    "budget_version_code": UNASSIGNED,
}


def get_default_value(name: str, kind: ColumnKind) -> object:
    """Return the default that replaces nulls in a column, or None if nulls are preserved."""
    return _DEFAULT_BY_KIND.get(kind, _DEFAULT_BY_NAME.get(name))


class MissingColumnError(ValueError):
    """Raised when an extract is missing a column declared in its schema."""


class CleaningLevel(Enum):
    """The amount of cleaning applied to an extract's rows before they are consumed."""

    RAW = "as delivered"
    TYPED = "typed, with repeats"
    COUNTED = "typed, each row once with its number of copies if it may repeat"
    STATED = "typed, each row once, without defaults"
    LOOSE = "with defaults, repeats allowed"
    CONFORMED = "with defaults, each row once"


@dataclass(frozen=True, eq=False)
class Extract:
    """A source table whose first column is its id. As a table input, it resolves to conformed rows by default."""

    domain: str
    name: str
    columns: Columns
    repeats: bool = False
    """Whether the source may contain duplicate rows."""
    form: CleaningLevel = CleaningLevel.CONFORMED

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def raw_table(self) -> str:
        """The name of the table in which the CSV loader stores this extract."""
        return f"{self.domain}__{self.name}"

    @property
    def text_schema(self) -> str:
        return ", ".join(
            f"{name} {_raw_type_ddl(kind)}" for name, kind in self.columns.items()
        )

    @property
    def merges_repeats(self) -> bool:
        return self.repeats and self.form in (
            CleaningLevel.COUNTED,
            CleaningLevel.STATED,
            CleaningLevel.CONFORMED,
        )

    @property
    def typed_id(self) -> str:
        """The SQL expression that casts the raw id column."""
        return CASTS[self.columns[self.id_column]](self.id_column)

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        return [name for name, kind in self.columns.items() if kind in kinds]

    def only(self, columns: str) -> "Extract":
        """Select the id and the given columns or ``array.field``s. Deduplication may shuffle them, so select few."""
        selected = {}
        for name, _, field in (
            column.partition(".") for column in [self.id_column, *names(columns)]
        ):
            kind = self.columns[name]
            selected[name] = (
                {**selected.get(name, {}), field: kind[field]} if field else kind
            )
        return replace(self, columns=selected)

    def raw(self) -> "Extract":
        return replace(self, form=CleaningLevel.RAW)

    def typed(self) -> "Extract":
        return replace(self, form=CleaningLevel.TYPED)

    def counted(self) -> "Extract":
        """Deduplicate and keep duplicate counts. Every other cleaned level can be derived from this one."""
        return replace(self, form=CleaningLevel.COUNTED)

    def stated(self) -> "Extract":
        """Skip defaults, for consumers that must distinguish an explicit zero from a null amount."""
        return replace(self, form=CleaningLevel.STATED)

    def loose(self) -> "Extract":
        """Skip deduplication to avoid a shuffle, for results that duplicates cannot affect, such as a maximum."""
        return replace(self, form=CleaningLevel.LOOSE)

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Clean a raw batch or streaming DataFrame to this extract's cleaning level."""
        missing_columns = [name for name in self.columns if name not in raw_df.columns]
        if missing_columns:
            raise MissingColumnError(
                f"Extract {self.name} lacks the column(s) {', '.join(missing_columns)}"
            )
        if self.form is CleaningLevel.RAW:
            return raw_df
        lineage_columns = [
            name
            for name in LINEAGE_COLUMNS
            if name in raw_df.columns and self.form is CleaningLevel.TYPED
        ]
        typed_df = raw_df.selectExpr(
            *self._each_value(_cast_sql, raw_df.schema), *lineage_columns
        )
        if self.form is CleaningLevel.COUNTED:
            return self.count_copies(typed_df)
        if self.merges_repeats:
            # Rows with the same id are identical. Unlike deduplicating by id, distinct() allows predicate pushdown.
            typed_df = typed_df.distinct()
        return typed_df if self.form is CleaningLevel.TYPED else self.restage(typed_df)

    def stage_apart(self, unique_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Like :meth:`stage`, but deduplicate only ``candidates_df``; ``unique_df`` has no duplicates and needs no shuffle."""
        staged_unique_df = replace(self, repeats=False).stage(unique_df)
        count_exprs = (
            [f"1L AS {_DUPLICATE_COUNT_COLUMN}"]
            if self.repeats and self.form is CleaningLevel.COUNTED
            else []
        )
        return staged_unique_df.selectExpr("*", *count_exprs).union(
            self.stage(candidates_df)
        )

    def typing_sql(self, query: str, schema: StructType) -> str:
        """Build a SELECT statement that casts the raw rows of ``query``, given their schema."""
        return f"SELECT {', '.join(self._each_value(_cast_sql, schema))} FROM ({query})"

    def count_copies(self, typed_df: DataFrame) -> DataFrame:
        """Deduplicate and count typed rows if the source may have duplicates. Any cleaned level can be derived from the result."""
        return (
            typed_df.groupBy(*self.columns).agg(
                F.count("*").alias(_DUPLICATE_COUNT_COLUMN)
            )
            if self.repeats
            else typed_df
        )

    def restage(self, deduplicated_df: DataFrame) -> DataFrame:
        """Convert rows that are already typed and deduplicated to this extract's cleaning level."""
        if self.form is CleaningLevel.TYPED and self.repeats:
            deduplicated_df = deduplicated_df.selectExpr(
                "*", f"explode(sequence(1, {_DUPLICATE_COUNT_COLUMN}))"
            )
        return deduplicated_df.selectExpr(
            *(
                self.columns
                if self.form in (CleaningLevel.TYPED, CleaningLevel.STATED)
                else self._each_value(_fill_default_sql)
            )
        )

    def _each_value(
        self,
        convert: Callable[[str, str, ColumnKind], str],
        raw_schema: StructType | None = None,
    ) -> list[str]:
        def build_column_expr(
            name: str, kind: ColumnKind | Mapping[str, ColumnKind]
        ) -> str:
            if isinstance(kind, ColumnKind):
                return convert(name, name, kind)
            field_exprs = (
                f"{convert(f'entry.{field}', field, field_kind)} AS {field}"
                for field, field_kind in kind.items()
            )
            # CSV has no array type, so arrays of structs arrive as JSON strings.
            is_json = raw_schema is not None and isinstance(
                raw_schema[name].dataType, StringType
            )
            array_expr = (
                f"from_json({name}, {literal(_raw_type_ddl(kind))})"
                if is_json
                else name
            )
            return f"transform({array_expr}, entry -> struct({', '.join(field_exprs)}))"

        return [
            f"{build_column_expr(name, kind)} AS {name}"
            for name, kind in self.columns.items()
        ]


def _raw_type_ddl(kind: ColumnKind | Mapping[str, ColumnKind]) -> str:
    if isinstance(kind, ColumnKind):
        return "string"
    return f"array<struct<{', '.join(f'{field}: string' for field in kind)}>>"


def _cast_sql(value: str, name: str, kind: ColumnKind) -> str:
    return CASTS[kind](value)


def _fill_default_sql(value: str, name: str, kind: ColumnKind) -> str:
    default = get_default_value(name, kind)
    return value if default is None else f"coalesce({value}, {literal(default)})"
