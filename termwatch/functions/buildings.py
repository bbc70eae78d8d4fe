"""Building type encoding. Jobs shuffle compact integer codes and map them to names only in their output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.functions.text import map_lookup
from termwatch.vocabulary import BUILDING_TYPES


def building_type_code(building: Column) -> Column:
    """Return the index of a building's type in ``BUILDING_TYPES``. Unknown and null buildings default to academic."""
    return map_lookup(
        building,
        {
            building_type.building: code
            for code, building_type in enumerate(BUILDING_TYPES)
            if building_type.building
        },
        0,
    )


def building_type_name(code: Column) -> Column:
    """Return the building type name for ``code``."""
    return F.lit([building_type.name for building_type in BUILDING_TYPES])[code]
