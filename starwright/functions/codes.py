"""Value encoding with static mappings, and content-based hash keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def enumerate_codes(values: Iterable[str]) -> dict[str, int]:
    """Map each value to its 1-based position."""
    return {value: code for code, value in enumerate(values, start=1)}


def encode(
    value: Column, codes: Mapping[str | int, str | int], unlisted: Column | None = None
) -> Column:
    """Look up the code for ``value`` without a join. Unmapped values return ``unlisted``, which defaults to null."""
    code = F.try_element_at(
        F.create_map(*[F.lit(part) for entry in codes.items() for part in entry]), value
    )
    return code if unlisted is None else F.coalesce(code, unlisted)


class ValueMapping(NamedTuple):
    """Replacements for specific column values and for null. Unmapped values pass through so they stay visible."""

    replacements: Mapping[str | int, str | int]
    for_null: str | int | None = None

    def applied_to(self, value: Column) -> Column:
        return encode(
            value, self.replacements, unlisted=F.coalesce(value, F.lit(self.for_null))
        )


def hash_key(*cols: Column) -> Column:
    """Return the MD5 hash of the columns cast to strings and joined by ``|``, treating nulls as empty strings."""
    return F.md5(
        F.concat_ws("|", *[F.coalesce(col.cast("string"), F.lit("")) for col in cols])
    )
