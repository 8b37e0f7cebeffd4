"""Static code lists. Each list defines both a column's encoding and its dimension table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.codes import ValueMapping, encode, enumerate_codes
from starwright.sources.literals import literal_table
from starwright.specs import TableSpec

HOME_COUNTRY = "United States"
HOME_REGION_PREFIX = "US-"


@dataclass(frozen=True)
class CodeList:
    """Value-to-code mapping for a source column. If set, ``null_value`` is the entry that nulls map to."""

    spec: TableSpec
    source_column: str
    codes: Mapping[str, int]
    null_value: str | None = None

    def entry(self, column: Column) -> Column:
        return (
            column
            if self.null_value is None
            else F.coalesce(column, F.lit(self.null_value))
        )

    def encoded(self, unlisted: int | None = None) -> Column:
        """Encode the source column, using ``unlisted`` as the default for unmapped values."""
        return encode(
            self.entry(F.col(self.source_column)), self.codes, F.lit(unlisted)
        )

    def recoding(self) -> ValueMapping:
        """Return a mapping that replaces raw values with their codes as strings."""
        string_codes = {value: str(code) for value, code in self.codes.items()}
        return ValueMapping(string_codes, for_null=string_codes.get(self.null_value))

    def table(self, spark: SparkSession) -> tuple[TableSpec, DataFrame]:
        dtypes = self.spec.columns.values()
        rows = [
            [code if dtype == "int" else value for dtype in dtypes]
            for value, code in self.codes.items()
        ]
        return self.spec, literal_table(spark, self.spec.columns, rows).coalesce(1)


# Values are listed in code order.
ARRIVAL_FLAGS = CodeList(
    TableSpec("dim_immigration_entdepa", {"code": "int", "entdepa": "string"}),
    "entdepa",
    enumerate_codes([*"GZTOPAKUHFBMNQJRI", "null"]),
    null_value="null",
)
DEPARTURE_FLAGS = CodeList(
    TableSpec("dim_immigration_entdepd", {"code": "int", "entdepd": "string"}),
    "entdepd",
    enumerate_codes([*"ORKNDIQJWLMVTYZG", "null"]),
    null_value="null",
)
AIRPORT_TYPES = CodeList(
    TableSpec("dim_airport_type", {"code": "int", "airport_type": "string"}),
    "type",
    enumerate_codes(
        "closed small_airport medium_airport large_airport heliport seaplane_base balloonport".split()
    ),
)
RACES = CodeList(
    TableSpec("dim_demographics_race", {"race_code": "int", "race_type": "string"}),
    "race",
    enumerate_codes(
        [
            "Hispanic or Latino",
            "White",
            "Asian",
            "Black or African-American",
            "American Indian and Alaska Native",
        ]
    ),
)

# Visa types by category: 1 business, 2 pleasure, 3 student.
_VISA_TYPES = {1: "B1 E1 E2 I I1 GMB WB", 2: "B2 WT CP CPL GMT SBP", 3: "F1 F2 M1 M2"}
VISA_CATEGORIES = CodeList(
    TableSpec("dim_immigration_visa", {"visa_type": "string", "visa": "int"}),
    "visatype",
    {
        visa_type: category
        for category, visa_types in _VISA_TYPES.items()
        for visa_type in visa_types.split()
    },
)
