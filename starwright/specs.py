"""Table specifications: schema, constraints and physical layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and Spark SQL type names."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Parquet doesn't enforce constraints; loads apply them and quality checks validate them.

    Attributes:
        columns: Column names and Spark SQL types, in order.
        key: Primary key columns.
        required: Non-nullable columns.
        widths: Maximum length of string columns, in characters.
        references: Mapping from each foreign key column to the table it references.
        generated: Surrogate ID columns generated by the load, independent of row content.
        partition_by: Partition columns.
        gather: Whether to rebalance by the partition columns before writing. The shuffle is unnecessary when
            each task's rows already fall in only a few partitions.
        gather_by_day: Timestamp column whose date is added to the rebalance key, so that large (e.g. monthly)
            partitions are sorted and written by many tasks. This adds files, but no partition folders.
        hash_by: Key column for additional hash partitioning, so that a merge rewrites only the partitions
            containing its keys (tables that support merges only).
        bucket_by: Bucketing column (catalog tables only).
        sort_by: Sort columns for each write, or for each bucket within it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    generated: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    gather: bool = True
    gather_by_day: str | None = None
    hash_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        constraint_columns = {
            *self.key,
            *self.required,
            *self.widths,
            *self.references,
            *self.generated,
        }
        layout_columns = {
            *self.partition_by,
            *self.sort_by,
            self.gather_by_day,
            self.hash_by,
            self.bucket_by,
        } - {None}
        if unknown_columns := (constraint_columns | layout_columns) - set(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)
