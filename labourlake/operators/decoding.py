"""Parsing of fixed-width records into typed columns, using each period's layout.

Positions are in bytes, so fields are sliced from the binary record and multi-byte characters never
shift later fields. The positions are inlined as literals in one projection: all periods are decoded
in a single scan, and variables are aligned by name even if their positions change between releases.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    from_json,
    get,
    lit,
    struct,
    substring,
    transform,
    trim,
    when,
)

from labourlake.functions.periods import Period
from labourlake.sources.small import collect_small, create_local_df
from labourlake.variables import (
    LINE_KEY,
    PERIOD,
    PERSON_TYPES,
    SPECIAL_CODES,
    WEIGHT_TYPE,
)

# Each record also contains its own period. These aliases distinguish it from the file's period columns.
RECORD_PERIOD_FIELDS = {"record_year": "year", "record_quarter": "quarter"}
FIELD_TYPES = {**dict.fromkeys(RECORD_PERIOD_FIELDS, "int"), **PERSON_TYPES}
FIELD_STATES = ["absent", "blank", "unreadable", "special", "valid"]

MAX_PERIODS = 4_000
_PERIOD_LAYOUT_SCHEMA = dict.fromkeys([*PERIOD, "layout_no", "record_length"], "int")


class FieldPosition(NamedTuple):
    """A field's one-based start position and width, in bytes."""

    start: int
    width: int


class Layout(NamedTuple):
    """A record's length in bytes and the position of each variable."""

    record_length: int
    fields: Mapping[str, FieldPosition]


class Layouts:
    """The record layouts of all periods."""

    def __init__(self, layouts_by_period: Mapping[Period, Layout]):
        self._layouts: list[Layout] = []
        self._periods: list[tuple[int, int, int, int]] = []
        for period, layout in sorted(layouts_by_period.items()):
            if layout not in self._layouts:
                self._layouts.append(layout)
            self._periods.append(
                (*period, self._layouts.index(layout), layout.record_length)
            )

    @classmethod
    def from_table(
        cls, fields: DataFrame, extra_variables: Sequence[str] = ()
    ) -> Layouts:
        """Load a table with one row per period and field, keeping the variables in use and `extra_variables`."""
        is_used = col("variable").isin(*PERIOD, *PERSON_TYPES, *extra_variables) & (
            col("start_pos") >= 1
        )
        periods = fields.groupBy(*PERIOD).agg(
            F.max(col("start_pos").cast("bigint") + col("width") - 1).alias(
                "record_length"
            ),
            collect_set(when(is_used, struct("variable", "start_pos", "width"))).alias(
                "fields"
            ),
        )
        return cls(
            {
                (year, quarter): Layout(
                    length,
                    {
                        name: FieldPosition(start, width)
                        for name, start, width in used_fields
                    },
                )
                for year, quarter, length, used_fields in collect_small(
                    periods, "periods with a layout", MAX_PERIODS
                )
            }
        )

    def attach(self, lines: DataFrame) -> DataFrame:
        """Join lines to the layout metadata required by `cut`, adding `record_length` and `excess_bytes`.

        `excess_bytes` is the line length minus `record_length`, ignoring one trailing carriage return.
        Both columns are null if the period has no layout.
        """
        # Safe to broadcast: there is one row per period, and `from_table` allows at most MAX_PERIODS.
        periods = broadcast(
            create_local_df(lines.sparkSession, _PERIOD_LAYOUT_SCHEMA, self._periods)
        )
        return lines.join(periods, PERIOD, "left").selectExpr(
            "*",
            "IF(layout_no IS NULL, NULL, length(raw)) AS readable_bytes",
            "length(raw) - IF(substring(raw, -1) = X'0D', 1, 0) - record_length AS excess_bytes",
        )

    def full_length(self, lines: DataFrame) -> DataFrame:
        """Return the lines that exactly match their period's record length, with the metadata required by `cut`."""
        return self.attach(lines).filter("excess_bytes = 0")

    def cut(
        self,
        lines_with_layout: DataFrame,
        columns: Sequence[str],
        offset_column: str | None = None,
    ) -> DataFrame:
        """Extract each field as a trimmed string column, or null if it is missing from the layout or the line.

        `offset_column` names a column with a byte offset to add to every position.
        """
        return lines_with_layout.selectExpr(
            "*", *[f"{self._text(name, offset_column)} AS {name}" for name in columns]
        )

    def weights(self, columns: Sequence[str]) -> Column:
        """Parse the given fields into an array of weights in one loop. Requires lines from `full_length`."""
        positions = [
            [layout.fields.get(name) for name in columns] for layout in self._layouts
        ]
        positions_by_layout = from_json(
            lit(json.dumps(positions)), "array<array<array<int>>>"
        )
        line_positions = get(positions_by_layout, "layout_no")
        raw_values = transform(
            line_positions,
            lambda pos: trim(substring("raw", pos[0], pos[1]).cast("string")),
        )
        return transform(
            raw_values,
            lambda text: when(
                text.rlike(_numeric_pattern(WEIGHT_TYPE)), text.try_cast(WEIGHT_TYPE)
            ),
        )

    def cut_distinct(self, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return deduplicated lines with the lengths from `attach` and the fields from `cut`, without `raw`."""
        fields = self.cut(self.attach(lines), columns)
        return fields.selectExpr(
            *LINE_KEY, "record_length", "excess_bytes", *columns
        ).distinct()

    def _text(self, column: str, offset_column: str | None) -> str:
        positions = [
            layout.fields.get(RECORD_PERIOD_FIELDS.get(column, column))
            for layout in self._layouts
        ]
        start = self._pick([pos and pos.start for pos in positions])
        width = self._pick([pos and pos.width for pos in positions])
        if offset_column:
            start = f"{start} + {offset_column}"
        in_bounds = f"{start} <= readable_bytes - ({width} - 1)" + (
            f" AND {start} >= 1" if offset_column else ""
        )
        return f"IF({in_bounds}, trim(CAST(substring(raw, {start}, {width}) AS STRING)), NULL)"

    @staticmethod
    def _pick(values: Sequence[int | None]) -> str:
        """Build a SQL expression that selects the entry of `values` for a line's layout."""
        literals = [
            "CAST(NULL AS INT)" if value is None else f"{value:d}"
            for value in values or [None]
        ]
        return (
            literals[0]
            if len(set(literals)) == 1
            else f"get(array({', '.join(literals)}), layout_no)"
        )


def _numeric_pattern(data_type: str) -> str:
    fraction = r"(\.[0-9]{1,8})?" if data_type == WEIGHT_TYPE else ""
    return rf"\A[0-9]+{fraction}\z"


def _parse_field_sql(column: str) -> str:
    data_type = FIELD_TYPES[column]
    return f"IF({column} RLIKE r'{_numeric_pattern(data_type)}', try_cast({column} AS {data_type}), NULL)"


def parse_field(column: str) -> Column:
    """Parse an extracted field. It must be ASCII digits that fit its type; weights may have a fractional part."""
    return expr(_parse_field_sql(column))


def parse_fields(fields: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse extracted fields into typed values. Missing, blank or malformed fields become null.

    With many fields, call this after the deduplication shuffle. Extracting and parsing them all in
    one stage generates a method that is too long for the JVM to compile, and runs three times slower.
    """
    return fields.withColumns({name: parse_field(name) for name in columns})


def is_unreadable(column: str) -> Column:
    """Return whether an extracted field is non-blank but cannot be parsed, or null if it is missing."""
    return expr(f"{column} != '' AND {_parse_field_sql(column)} IS NULL")


def field_state(column: str) -> Column:
    """Return the index in FIELD_STATES of the first state that matches an extracted field."""
    is_special = " OR ".join(
        f"{_parse_field_sql(column)} = {code:d}"
        for code in SPECIAL_CODES.get(column, [])
    )
    conditions = [
        f"{column} IS NULL",
        f"{column} = ''",
        f"{_parse_field_sql(column)} IS NULL",
        is_special or "false",
        "true",
    ]
    return expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(conditions))} END"
    )


def matches_any_code(column: str, codes: Sequence[int]) -> Column:
    """Return 1 if an extracted field's value is in `codes`, else 0, using a regex to avoid parsing it."""
    code_pattern = "|".join(str(code) for code in codes if code >= 0)
    return expr(
        rf"IF({column} RLIKE r'\A0*(?:{code_pattern})\z', 1, 0)"
        if code_pattern
        else "0"
    )
