"""Registry of the three feature families, with helpers to build, join and unpivot their tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwatch.features import attestation, movement, static
from termwatch.operators.joins import union_by_name
from termwatch.operators.point_in_time import assemble_features
from termwatch.operators.reshape import melt, explode_entries
from termwatch.session import create_local_dataframe
from termwatch.sources.schemas import get_schema_ddl
from termwatch.sources.tables import Tables, to_records


@dataclass(frozen=True)
class FeatureFamily:
    """Definition of a feature table: the sources it reads besides ``targets``, and the columns it adds.

    ``totals`` lists the count and sum features, which are 0 when there are no matching facts.
    """

    name: str
    sources: tuple[str, ...]
    builder: Callable[..., DataFrame]
    features: tuple[str, ...]
    totals: tuple[str, ...]
    text_features: tuple[str, ...] = ()

    @property
    def numeric_features(self) -> list[str]:
        return [name for name in self.features if name not in self.text_features]

    def build(self, records: Tables, **options: object) -> DataFrame:
        """Build the family's feature table for all cohorts from typed records."""
        return self.builder(
            records["targets"], *(records[source] for source in self.sources), **options
        )

    def schema(self, spark: SparkSession) -> StructType:
        """Return the schema of the family's feature table, assuming the targets have no extra columns."""
        empty_tables = {
            name: create_local_dataframe(spark, [], get_schema_ddl(name))
            for name in ("targets", *self.sources)
        }
        return self.build(
            {name: to_records(df, name) for name, df in empty_tables.items()}
        ).schema


ATTESTATION = FeatureFamily(
    "attestation",
    ("assessments",),
    attestation.attestation_features,
    attestation.FEATURES,
    attestation.COUNT_FEATURES,
)
MOVEMENT = FeatureFamily(
    "movement",
    ("swipes", "identity_map"),
    movement.movement_features,
    movement.FEATURES,
    totals=movement.COUNT_FEATURES + movement.DWELL_FEATURES,
    text_features=("most_visited",),
)
STATIC = FeatureFamily(
    "static",
    ("admissions",),
    static.static_features,
    static.FEATURES,
    totals=("num_times_enrolled", "num_times_not_enrolled"),
    text_features=("country", "enrolled", "subjects", "spec_name"),
)
FAMILIES = {family.name: family for family in (ATTESTATION, MOVEMENT, STATIC)}


def build_feature_tables(records: Tables) -> dict[str, DataFrame]:
    """Build the feature table for every family, keyed by family name."""
    return {name: family.build(records) for name, family in FAMILIES.items()}


def combine_families(targets: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join the feature tables into one row per observation, with nulls where a family has no row."""
    combined, *others = (
        table.select("target_id", *FAMILIES[name].features)
        for name, table in tables.items()
    )
    for other in others:
        combined = combined.join(other, "target_id", "full")
    return assemble_features(targets, combined, ["target_id"])


def unpivot_numeric_features(
    tables: Mapping[str, DataFrame], *id_columns: str
) -> DataFrame:
    """Unpivot numeric features to long format, with columns ``family``, ``id_columns``, ``feature`` and ``value``."""
    return union_by_name(
        table.select(
            F.lit(name).alias("family"),
            *id_columns,
            melt(FAMILIES[name].numeric_features, "feature", "value", "double"),
        )
        for name, table in tables.items()
    )


def unpivot_features(tables: Mapping[str, DataFrame], *id_columns: str) -> DataFrame:
    """Unpivot to one row per family, observation and feature, with the value in ``number_value`` or ``text_value``."""

    def unpivot_family(family: FeatureFamily, table: DataFrame) -> DataFrame:
        value_exprs = {
            name: (
                ["double(NULL)", name]
                if name in family.text_features
                else [f"double({name})", "string(NULL)"]
            )
            for name in family.features
        }
        entries = explode_entries(value_exprs, "feature", "number_value", "text_value")
        return table.select(F.lit(family.name).alias("family"), *id_columns, entries)

    return union_by_name(
        unpivot_family(FAMILIES[name], table) for name, table in tables.items()
    )
