"""Feed declarations: the schema of a log's typed table and the source mapping for each column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from logloom.feeds.types import FORMATTED_TYPES, TIME_TYPES, TYPES, raw_type
from logloom.functions.json import split_flat_path
from logloom.functions.sql import may_reference_column
from logloom.operators.period import EVENT_DATE

Source = str | int


class DeclarationError(ValueError):
    """Raised when a feed declaration is invalid."""


@dataclass(frozen=True)
class Field:
    """A column read from the record.

    Attributes:
        name: The column name.
        type: One of ``logloom.feeds.types.TYPES``. Values that cannot be cast become null.
        source: A JSON pointer such as ``/a/0/b``, a position in a delimited line, or ``@name`` for a
            metadata column of the record. If several are given, the first non-null value is used.
            Defaults to the top-level key matching the column name.
        format: The pattern for ``datetime``, or the regular expression for ``datetime_parts``.
        default: The value used to fill nulls.
        primary: Marks the event time column. Records without an event time are rejected.
        hidden: The column is visible to derived columns but not stored.
    """

    name: str
    type: str = "string"
    source: Source | Sequence[Source] | None = None
    format: str | None = None
    default: Any = None
    primary: bool = False
    hidden: bool = False

    def __post_init__(self) -> None:
        if self.type not in TYPES:
            raise DeclarationError(
                f"column {self.name!r} has the unknown type {self.type!r}"
            )
        if (self.type in FORMATTED_TYPES) != (self.format is not None):
            raise DeclarationError(
                f"column {self.name!r}: exactly {FORMATTED_TYPES} take a format"
            )
        if self.primary and (self.hidden or self.type not in TIME_TYPES):
            raise DeclarationError(
                f"the primary column {self.name!r} must be a stored time"
            )

    @property
    def sources(self) -> tuple[Source, ...]:
        """The field's sources, in order of precedence."""
        if self.source is None:
            return (_key_to_pointer(self.name),)
        return (self.source,) if isinstance(self.source, Source) else tuple(self.source)


@dataclass(frozen=True)
class Derived:
    """A column computed by a Spark SQL expression that can reference any field or earlier derived column.

    It replaces any existing column with the same name.
    """

    name: str
    sql: str
    hidden: bool = False


@dataclass(frozen=True)
class CatchAll:
    """A JSON column that captures the top-level members not mapped to any field."""

    name: str
    hidden: bool = False


Column = Field | Derived | CatchAll


@dataclass(frozen=True)
class Each:
    """Explodes an event into one row per object in an array, or one row with nulls if there are none.

    Attributes:
        column: The ``array<json>`` field to explode; it is not stored.
        position: The name of the zero-based element index column.
        fields: The fields to extract from each element.
    """

    column: str
    position: str
    fields: Sequence[Field]


@dataclass(frozen=True)
class Feed:
    """Defines how raw records are parsed into rows of a typed table.

    Attributes:
        name: The feed name, also used as the table name.
        columns: Column definitions, in output order.
        null_markers: Strings treated as null when they match the entire value.
        delimiter: The field delimiter. If unset, records are parsed as JSON objects.
        width: The number of fields in a valid delimited line.
        functions: Named SQL definitions that derived columns may call; see ``operators.derive``.
        each: Set to explode each event into multiple rows.
        flatten: Whether a column name or source such as ``a.b[1].c`` is also resolved as a path
            into nested objects and arrays.
        takes_over: Names of feeds whose HTTP routes are redirected to this feed.
        routes: Additional (table, transform) name pairs that route posted events to this feed.
        promoted: Extra stored columns, each mapped to a SQL expression over the typed row. Filtering on a map entry
            reads the whole map, whereas a filter on a promoted copy is pushed down to the Parquet scan.
        indexed: High-cardinality stored columns used in point lookups; they get Bloom filters.
    """

    name: str
    columns: Sequence[Column]
    null_markers: Sequence[str] = ()
    delimiter: str | None = None
    width: int | None = None
    functions: Mapping[str, str] = field(default_factory=dict)
    each: Each | None = None
    flatten: bool = False
    takes_over: Sequence[str] = ()
    routes: Sequence[Sequence[str]] = ()
    promoted: Mapping[str, str] = field(default_factory=dict)
    indexed: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.takes_over, str) or any(
            isinstance(route, str) or len(route) != 2 for route in self.routes
        ):
            raise DeclarationError(
                f"feed {self.name!r} needs a list in takes_over, and pairs of names in routes"
            )
        if self.flatten:
            object.__setattr__(
                self,
                "columns",
                [_resolve_flat_paths(column) for column in self.columns],
            )
        if self.each and (self.each.column, "array<json>") not in [
            (col.name, col.type) for col in self.fields
        ]:
            raise DeclarationError(
                f"feed {self.name!r} needs the array<json> field {self.each.column!r}"
            )
        primary_names = [column.name for column in self.fields if column.primary]
        if len(primary_names) != 1:
            raise DeclarationError(
                f"feed {self.name!r} needs exactly one primary time, not {primary_names}"
            )
        names = [
            column.name.lower()
            for column in self.columns
            if not isinstance(column, Derived)
        ]
        if len(set(names)) != len(names):
            raise DeclarationError(f"feed {self.name!r} reads two columns of one name")
        if any(
            column.name.startswith("_") or column.name.lower() == EVENT_DATE
            for column in self.columns
        ):
            raise DeclarationError(
                f"feed {self.name!r}: {EVENT_DATE!r} and names that start with '_' are reserved"
            )
        if any(
            column.name.lower() == primary_names[0].lower() for column in self.derived
        ):
            raise DeclarationError(
                f"feed {self.name!r} must not replace its primary time once it is checked"
            )
        if self.delimiter is not None and any(
            isinstance(column, CatchAll) for column in self.columns
        ):
            raise DeclarationError(
                f"feed {self.name!r} has no named members for a catch-all"
            )
        if self.delimiter is not None and (len(self.delimiter) != 1 or not self.width):
            raise DeclarationError(
                f"feed {self.name!r} needs a one-character delimiter and a width"
            )
        for column in self.fields:
            if not column.sources or not all(
                self._can_read(column, source) for source in column.sources
            ):
                raise DeclarationError(
                    f"column {column.name!r} cannot be read from {column.sources}"
                )
        if conflicts := {name.lower() for name in self.promoted} & {
            EVENT_DATE,
            *map(str.lower, self.row_columns),
        }:
            raise DeclarationError(
                f"feed {self.name!r} promotes values to names that are taken: {sorted(conflicts)}"
            )
        if unknown := set(self.indexed) - {*self.row_columns, *self.promoted}:
            raise DeclarationError(
                f"feed {self.name!r} indexes columns that it does not store: {sorted(unknown)}"
            )

    def _can_read(self, column: Field, source: Source) -> bool:
        is_string = raw_type(column.type) == "string"
        if isinstance(source, int):
            return is_string and self.delimiter is not None and source >= 0
        if source.startswith("@"):
            return is_string
        return self.delimiter is None and (self.flatten or source.startswith("/"))

    @classmethod
    def from_dict(cls, declaration: Mapping[str, Any]) -> Feed:
        """Build a feed from a mapping, such as parsed JSON, whose keys match this class's attributes.

        A column with ``sql`` is derived, and one with ``"catch_all": true`` is the catch-all.
        """
        try:
            return cls(**_parse_arguments(declaration))
        except (KeyError, TypeError) as error:
            raise DeclarationError(f"malformed feed declaration: {error}") from error

    def revised(self, overrides: Mapping[str, Any]) -> Feed:
        """Return a copy of the feed with ``overrides`` applied, given in the ``from_dict`` format.

        Each column replaces the existing one of the same kind and name, or is appended if there is none.
        """
        try:
            kwargs = _parse_arguments(overrides)
            new_columns = {
                (type(column), column.name): column for column in kwargs["columns"]
            }
            merged_columns = [
                new_columns.pop((type(column), column.name), column)
                for column in self.columns
            ]
            return replace(
                self, **{**kwargs, "columns": [*merged_columns, *new_columns.values()]}
            )
        except (KeyError, TypeError) as error:
            raise DeclarationError(
                f"malformed change of feed {self.name!r}: {error}"
            ) from error

    @property
    def fields(self) -> list[Field]:
        """The columns read from the record."""
        return [column for column in self.columns if isinstance(column, Field)]

    @property
    def derived(self) -> list[Derived]:
        """The derived columns, in declaration order."""
        return [column for column in self.columns if isinstance(column, Derived)]

    @property
    def primary(self) -> Field:
        """The event time field."""
        return next(column for column in self.fields if column.primary)

    @property
    def stored(self) -> list[str]:
        """The names of the columns that are not hidden."""
        hidden_by_name = {column.name: column.hidden for column in self.columns}
        return [name for name in hidden_by_name if not hidden_by_name[name]]

    @property
    def row_columns(self) -> list[str]:
        """The ``stored`` column names, with the ``each`` array column dropped and its element fields appended."""
        if not self.each:
            return self.stored
        return [name for name in self.stored if name != self.each.column] + [
            col.name for col in self.each.fields
        ]

    def only(self, names: Iterable[str]) -> Feed:
        """Return the feed pruned to the event time, the columns in ``names`` and their dependencies.

        The pruned feed accepts the same records, but the parser can skip all other values.
        """
        required = {
            self.primary.name,
            *names,
            *([self.each.column] if self.each else []),
        }
        previous_size = 0
        while len(required) > previous_size:
            previous_size = len(required)
            sql = " ".join(col.sql for col in self.derived if col.name in required)
            required |= {
                column.name
                for column in self.columns
                if may_reference_column(sql, column.name)
            }
        columns = [column for column in self.columns if column.name in required]
        if any(isinstance(column, CatchAll) for column in columns):
            return self
        each = self.each and replace(
            self.each, fields=[col for col in self.each.fields if col.name in required]
        )
        return replace(self, columns=columns, each=each, promoted={}, indexed=())


def is_flat_path(source: Source) -> bool:
    """Return whether a source is a flattened path such as ``a.b[1].c``."""
    return isinstance(source, str) and not source.startswith(("/", "@"))


def parse_json_pointer(pointer: str) -> list[str]:
    """Split a JSON pointer into unescaped keys and array indices."""
    return [
        segment.replace("~1", "/").replace("~0", "~")
        for segment in pointer.split("/")[1:]
    ]


def _resolve_flat_paths(column: Column) -> Column:
    """Use a field's name as its path if it has no source. Single-segment paths become pointers, which are faster."""
    if not isinstance(column, Field):
        return column
    paths = [column.name] if column.source is None else column.sources
    sources = (
        (
            _key_to_pointer(path)
            if is_flat_path(path) and len(split_flat_path(path)) == 1
            else path
        )
        for path in paths
    )
    return replace(column, source=tuple(sources))


def _key_to_pointer(key: str) -> str:
    return "/" + key.replace("~", "~0").replace("/", "~1")


def _parse_arguments(declaration: Mapping[str, Any]) -> dict[str, Any]:
    kwargs = {
        **declaration,
        "columns": [
            _parse_column(dict(column)) for column in declaration.get("columns", ())
        ],
    }
    if each := declaration.get("each"):
        kwargs["each"] = Each(
            **{**each, "fields": [Field(**column) for column in each["fields"]]}
        )
    return kwargs


def _parse_column(declaration: dict[str, Any]) -> Column:
    if declaration.pop("catch_all", False):
        return CatchAll(**declaration)
    return Derived(**declaration) if "sql" in declaration else Field(**declaration)
