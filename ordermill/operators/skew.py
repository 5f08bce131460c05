"""Salted joins that handle data skew without knowing the hot keys in advance.

Each row is hashed to one of 64 salts. An aggregation with a map-side combine records
the salts each key uses in a bitmask, and the key's single lookup row is replicated only
for those salts. A key with one row needs no replication, a hot key is spread over 64 tasks, and
adaptive query execution can split these further because both sides of the join are plain shuffles.

Callers that know an upper bound on the row count of a narrow lookup table pass it as ``at_most``.
Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast instead; the result is the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"
MAX_BROADCAST_ROWS = 500_000
MAX_SIEVE_WORDS = 1 << 21
FIXED_SALTS = 16
_MASK_BITS = 64


def with_salt(rows: DataFrame, spread: Sequence[str]) -> DataFrame:
    """Add ``_salt`` by hashing the ``spread`` columns, which should vary among rows with the same key."""
    return rows.withColumn(SALT, F.hash(*spread).bitwiseAND(_MASK_BITS - 1))


def collect_salts() -> Column:
    """Return an aggregate expression that collects a group's salts into the ``_salts`` bitmask."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT})) AS {SALTS}")


def broadcast_if_small(table: DataFrame, at_most: float) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``at_most`` is within the broadcast threshold."""
    return F.broadcast(table) if at_most <= MAX_BROADCAST_ROWS else table


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    at_most: float = inf,
) -> DataFrame:
    """Join salted rows to ``lookup_df``, which has one row per key with that key's ``_salts`` bitmask."""
    if at_most <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df.drop(SALTS)), list(key), how)
    used_salts = F.expr(
        f"explode(filter(sequence(0, {_MASK_BITS - 1}), bit -> bit_get({SALTS}, bit) = 1))"
    )
    return rows.join(
        lookup_df.withColumn(SALT, used_salts).drop(SALTS), [*key, SALT], how
    )


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    agg_exprs: Sequence[str],
    at_most: float = inf,
) -> DataFrame:
    """Add named SQL aggregates per group; a skew-resistant equivalent of a window over a non-null ``key``."""
    rows = with_salt(rows, spread)
    totals_df = rows.groupBy(*key).agg(collect_salts(), *map(F.expr, agg_exprs))
    return salted_join(rows, totals_df, key, at_most=at_most).drop(SALT)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    at_most: float = inf,
) -> DataFrame:
    """Left join a batch or streaming DataFrame to a lookup table that has few rows per key.

    A stream cannot be scanned twice to find the salts it uses, so the whole table is replicated for 16 fixed salts.
    """
    if at_most <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(key), "left")
    if rows.isStreaming:
        replicated_df = table.withColumn(
            SALT, F.explode(F.lit(list(range(FIXED_SALTS))))
        )
        rows = rows.withColumn(SALT, F.pmod(F.hash(*spread), F.lit(FIXED_SALTS)))
        return rows.join(replicated_df, [*key, SALT], "left").drop(SALT)
    rows = with_salt(rows, spread)
    return salted_join(
        rows,
        rows.groupBy(*key).agg(collect_salts()).join(table, list(key)),
        key,
        "left",
    ).drop(SALT)


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, hash_col: str, at_most: int
) -> DataFrame:
    """Drop most rows whose ``hash_col`` has no match in the table, to reduce the shuffle in a later join.

    The table's hashes are broadcast as a Bloom filter of bounded size, which has no false negatives.
    """
    return (
        rows
        if at_most <= MAX_BROADCAST_ROWS
        else _join_bloom_filter(rows, table, hash_col, at_most, "semi")
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, at_most: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with and without a match in single-column ``keys_df``. Only Bloom filter hits are shuffled."""
    (key,) = keys_df.columns
    if at_most <= MAX_BROADCAST_ROWS:
        return tuple(
            rows.join(F.broadcast(keys_df), key, how).select(*rows.columns)
            for how in ("semi", "anti")
        )
    hashed_dfs = [df.withColumn("_hash", F.xxhash64(key)) for df in (rows, keys_df)]
    hits_df, misses_df = (
        _join_bloom_filter(*hashed_dfs, "_hash", at_most, how).drop("_hash")
        for how in ("semi", "anti")
    )
    matched_df, false_positives_df = (
        hits_df.join(keys_df, key, how).select(*rows.columns)
        for how in ("semi", "anti")
    )
    return matched_df, misses_df.union(false_positives_df)


def _join_bloom_filter(
    rows: DataFrame, table: DataFrame, hash_col: str, at_most: int, how: str
) -> DataFrame:
    word_index = F.expr(
        f"pmod(shiftright({hash_col}, 6), {min(at_most, MAX_SIEVE_WORDS)})"
    )
    bitmask = f"shiftleft(1L, int({hash_col} & 63))"
    bloom_df = table.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & F.expr(f"_bits & {bitmask} != 0"),
        how,
    )
