"""Column expressions for zip prefixes, states, regions and distances."""

from __future__ import annotations

from math import inf
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.buckets import bucket_label

EARTH_RADIUS_KM = 6371
ZIP_PREFIX_LENGTH = 5

# State codes for each of Brazil's five regions.
REGION_STATES = {
    "N": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "NE": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "CO": ("DF", "GO", "MS", "MT"),
    "SE": ("ES", "MG", "RJ", "SP"),
    "S": ("PR", "RS", "SC"),
}
OTHER_REGION = "other"

# Shipping distance bucket edges (in kilometres) and labels.
DISTANCE_EDGES = (0, 500, 1500, inf)
DISTANCE_LABELS = ("d_0_500", "d_500_1500", "d_1500_plus")
UNKNOWN_DISTANCE = "d_unknown"


def pad_zip_prefix(prefix: str) -> Column:
    """Left-pad a zip prefix to restore leading zeros, without truncating longer values."""
    return F.expr(
        f"lpad({prefix}, greatest(length({prefix}), {ZIP_PREFIX_LENGTH}), '0')"
    )


def state_to_region(state: str) -> Column:
    """Map a case-insensitive state code to its region, or 'other' if unknown or null."""
    entries = ", ".join(
        f"'{code}', '{region}'"
        for region, codes in REGION_STATES.items()
        for code in codes
    )
    return F.expr(
        f"coalesce(try_element_at(map({entries}), {_upper_sql(state)}), '{OTHER_REGION}')"
    )


def same_state(left: str, right: str) -> Column:
    """Return 1 if both states are non-null and equal ignoring case, otherwise 0."""
    return F.expr(f"if({_upper_sql(left)} = {_upper_sql(right)}, 1, 0)")


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance in km between points given in degrees, or null if any coordinate is null."""
    haversine = F.expr(
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = F.expr(f"{lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL")
    return F.when(has_coordinates, F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def distance_bucket(distance_km: str) -> Column:
    """Return the shipping distance bucket, or 'd_unknown' for null."""
    return F.coalesce(
        bucket_label(distance_km, DISTANCE_EDGES, DISTANCE_LABELS),
        F.lit(UNKNOWN_DISTANCE),
    )


def _upper_sql(text: str) -> str:
    """Build SQL to uppercase a string. ASCII bypasses ``upper``, whose first call takes seconds to load Unicode tables."""
    ascii_upper_sql = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return (
        f"if(octet_length({text}) > length({text}), upper({text}), {ascii_upper_sql})"
    )
