"""Declarative table specs that drive reading, writing and validation."""

from __future__ import annotations

from dataclasses import dataclass, replace

ID = "bigint"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, `parent` names the referenced table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key. `by_month` partitions the table by month.

    `day_key` names the primary key column that identifies a day, if there is one.
    """

    name: str
    primary_key: tuple[str, ...]
    fields: tuple[Field, ...]
    by_month: bool = False
    day_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def id_column(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.primary_key
        return column

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def parents(self) -> dict[str, str]:
        return {field.name: field.parent for field in self.fields if field.parent}

    def side_table(self, *extra_fields: Field) -> TableSpec:
        """Return a spec for rejected rows: the same columns, unconstrained, plus `extra_fields`."""
        nullable_fields = (
            Field(field.name, field.type, required=False) for field in self.fields
        )
        return replace(self, fields=(*nullable_fields, *extra_fields))


REASON_FIELD = Field("reason", TEXT)
