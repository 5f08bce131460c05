"""Encode feature columns into feature vector slots, using statistics fitted on the training set only."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.literals import double_sql, string_array_sql
from ordermill.functions.numbers import zero_filled
from ordermill.operators.ranking import with_position
from ordermill.operators.reshape import unpivot_to_segments, top_per_group, union_all
from ordermill.operators.skew import lookup_join
from ordermill.operators.validation import MISSING
from ordermill.session import run_concurrently
from ordermill.sources.folder import Folder
from ordermill.sources.small_tables import create_small_dataframe

# An encoded row is two parallel arrays with one entry per source column: the slot index and its value.
SLOTS = "slots"
VALUES = "slot_values"

# Maximum number of levels per column to inline in the query plan. Higher-cardinality columns use a lookup join.
MAX_LISTED_LEVELS = 256

_METADATA_FILE = "encoder.json"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns: standardised numerics, one-hot categoricals and IDs encoded by frequency rank."""

    numeric: tuple[str, ...]
    onehot: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns, in slot order."""
        return (*self.numeric, *self.onehot, *self.ordinal)

    def without(self, excluded: Sequence[str]) -> FeatureSet:
        """Return a copy with the excluded columns removed."""
        return FeatureSet(
            *(
                tuple(name for name in names if name not in excluded)
                for names in astuple(self)
            )
        )


class Slot(NamedTuple):
    """One element of the feature vector. ``centre`` and ``spread`` are set only for numeric slots."""

    feature: str
    kind: str
    centre: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class FrequencyCodes:
    """Lookup table of a column's ``size`` distinct values with their count ``n`` and ``code``, applied by a join."""

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> FrequencyCodes:
        """Assign zero-based codes to non-null values by descending frequency, breaking ties by ascending value."""
        counts_df = (
            df.filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .agg(F.count("*").alias("n"))
        )
        return cls(*with_position(counts_df, [F.desc("n"), F.asc(column)], "code"))


@dataclass(frozen=True)
class LevelTable:
    """Lookup table of the ``size`` levels of a high-cardinality one-hot column.

    Maps each ``level`` to ``place``, its zero-based index in ascending order.
    """

    table: DataFrame
    size: int

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[str]:
        """Collect the levels to the driver in order. Only used by models, which already hold one weight per level."""
        return iter(self.table.toArrow().sort_by("place")["level"].to_pylist())


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes features using fitted scaling parameters, category levels and frequency codes."""

    scales: Mapping[str, Sequence[float]]
    levels: Mapping[str, Sequence[str] | LevelTable]
    codes: Mapping[str, FrequencyCodes]

    @classmethod
    def fit(cls, train: DataFrame, features: FeatureSet) -> FeatureEncoder:
        """Fit on a materialised DataFrame. Null numerics are imputed as 0 and null categories as '__missing__'."""
        _require_columns(train, features.columns)
        scales, levels, *codes = run_concurrently(
            train.sparkSession,
            partial(_fit_scales, train, features.numeric),
            partial(_fit_levels, train, features.onehot),
            *(
                partial(FrequencyCodes.fit, train, column)
                for column in features.ordinal
            ),
        )
        return cls(scales, levels, dict(zip(features.ordinal, codes)))

    @property
    def columns(self) -> list[str]:
        """The source columns, in the order of an encoded row's entries."""
        return [*self.scales, *self.levels, *self.codes]

    @cached_property
    def slots(self) -> list[Slot]:
        """All slots in order: numeric, one-hot, ordinal."""
        return [
            *(
                Slot(name, "numeric", mean, stddev)
                for name, (mean, stddev) in self.scales.items()
            ),
            *(
                Slot(f"{name}_{level}", "onehot")
                for name, levels in self.levels.items()
                for level in levels
            ),
            *(Slot(name, "ordinal") for name in self.codes),
        ]

    @property
    def slot_names(self) -> list[str]:
        """The feature name of each slot."""
        return [slot.feature for slot in self.slots]

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return len(self.scales) + sum(map(len, self.levels.values())) + len(self.codes)

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return ``slots`` as a DataFrame with a ``feature_index`` column, without collecting any level table."""
        schema = "feature_index int, feature string, kind string, centre double, spread double"
        local_rows = [
            (index, name, "numeric", *scale)
            for index, (name, scale) in enumerate(self.scales.items())
        ]
        offset, level_dfs = len(local_rows), []
        for name, levels in self.levels.items():
            if isinstance(levels, LevelTable):
                exprs = (
                    f"int({offset} + place) AS feature_index",
                    f"'{name}_' || level AS feature",
                    "'onehot' AS kind",
                )
                level_dfs.append(
                    levels.table.selectExpr(
                        *exprs, "double(null) AS centre", "double(null) AS spread"
                    )
                )
            else:
                local_rows += [
                    (index, *Slot(f"{name}_{level}", "onehot"))
                    for index, level in enumerate(levels, offset)
                ]
            offset += len(levels)
        local_rows += [
            (index, *Slot(name, "ordinal"))
            for index, name in enumerate(self.codes, offset)
        ]
        return union_all(
            [create_small_dataframe(spark, local_rows, schema), *level_dfs]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``slots`` and ``slot_values`` columns to a batch or streaming DataFrame.

        An unseen level gets the value 0, and a null or unseen ID gets the first unused code. To limit join skew,
        rows that share an ID or level are distributed across tasks by the first column, which should be the row key.
        """
        _require_columns(df, self.columns)
        joined_df = df
        index_exprs = []
        salt_cols = df.columns[:1]
        for name, codes in self.codes.items():
            joined_df = lookup_join(
                joined_df,
                codes.table.selectExpr(name, f"code AS _{name}_code"),
                [name],
                salt_cols,
                codes.size,
            )
        for name, levels in self.levels.items():
            if isinstance(levels, LevelTable):
                lookup_df = levels.table.selectExpr(
                    "level AS _level", f"place AS _{name}_found"
                )
                joined_df = lookup_join(
                    joined_df.withColumn("_level", F.expr(_level_sql(name))),
                    lookup_df,
                    ["_level"],
                    salt_cols,
                    levels.size,
                )
                index_exprs.append(
                    f"int(coalesce(_{name}_found + 1, 0)) AS _{name}_place"
                )
            else:
                index_exprs.append(
                    f"int(array_position({string_array_sql(levels)}, {_level_sql(name)})) AS _{name}_place"
                )
        slots, values = (
            f"array({', '.join(exprs)})" for exprs in zip(*self._entries())
        )
        return joined_df.selectExpr("*", *index_exprs).selectExpr(
            *df.columns, f"{slots} AS {SLOTS}", f"{values} AS {VALUES}"
        )

    def scaled_numbers(self) -> Column:
        """Return the standardised numeric values of an encoded row."""
        return F.slice(VALUES, 1, len(self.scales))

    def hot_slots(self) -> Column:
        """Return the indices of an encoded row's active one-hot slots, in ascending order."""
        start = len(self.scales)
        end = len(self.scales) + len(self.levels)
        return F.expr(
            f"filter({SLOTS}, (slot, i) -> i >= {start} AND i < {end} AND {VALUES}[i] = 1)"
        )

    def value_of(self, column: str) -> Column:
        """Return the encoded value of a source column."""
        return F.col(VALUES)[self.columns.index(column)]

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``features`` column containing the encoded row as a sparse Spark ML vector."""
        feature_cols, offset = [], 0
        for index, name in enumerate(self.columns):
            n_slots = len(self.levels.get(name, [name]))
            value_sql, metadata = f"{VALUES}[{index}]", {}
            if name in self.levels:
                # Unseen levels map to an extra last category, which OneHotEncoder drops.
                value_sql = (
                    f"if({value_sql} = 0, {n_slots}, {SLOTS}[{index}] - {offset})"
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": n_slots + 1}}
            feature_cols.append(F.expr(value_sql).alias(f"_{name}", metadata=metadata))
            offset += n_slots
        df = encoded_df.select("*", *feature_cols)
        onehot_cols = {f"_{name}": f"_{name}_slots" for name in self.levels}
        if onehot_cols:
            df = (
                OneHotEncoder(
                    inputCols=[*onehot_cols], outputCols=[*onehot_cols.values()]
                )
                .fit(df)
                .transform(df)
            )
        input_cols = [onehot_cols.get(f"_{name}", f"_{name}") for name in self.columns]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        ).transform(df)
        # Strip the attribute types so that trees treat every slot as continuous and split on a threshold.
        untyped_metadata = {"ml_attr": {"num_attrs": self.width}}
        return assembled_df.selectExpr(*encoded_df.columns, "features").withMetadata(
            "features", untyped_metadata
        )

    def save(self, folder: Folder) -> None:
        """Save the encoder to a new folder."""
        level_tables = {
            name: levels
            for name, levels in self.levels.items()
            if isinstance(levels, LevelTable)
        }
        folder.write_tables(
            {
                name: lookup.table
                for name, lookup in {**self.codes, **level_tables}.items()
            }
        )
        levels = {
            **self.levels,
            **{name: levels.size for name, levels in level_tables.items()},
        }
        cardinalities = {name: codes.size for name, codes in self.codes.items()}
        folder.write_json(
            _METADATA_FILE,
            {"scales": self.scales, "levels": levels, "coded": cardinalities},
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureEncoder:
        """Load a saved encoder."""
        metadata = folder.read_json(_METADATA_FILE)
        codes = {
            name: FrequencyCodes(
                folder.read_table(name, f"{name} string, n bigint, code bigint"), size
            )
            for name, size in metadata["coded"].items()
        }
        levels = {
            name: (
                LevelTable(folder.read_table(name), size_or_levels)
                if isinstance(size_or_levels, int)
                else size_or_levels
            )
            for name, size_or_levels in metadata["levels"].items()
        }
        return cls(metadata["scales"], levels, codes)

    def _entries(self) -> Iterator[tuple[str, str]]:
        """Yield SQL expressions for each source column's slot index and value, in ascending slot order."""
        slot = 0
        for name, (mean, stddev) in self.scales.items():
            yield str(
                slot
            ), f"(coalesce({name}, 0) - {double_sql(mean)}) / {double_sql(stddev)}"
            slot += 1
        for name, levels in self.levels.items():
            yield f"{slot} + greatest(_{name}_place - 1, 0)", f"signum(_{name}_place)"
            slot += len(levels)
        for name, codes in self.codes.items():
            yield str(slot), f"double(coalesce(_{name}_code, {codes.size}))"
            slot += 1


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    if missing_cols := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"the rows cannot supply these features of the model: {', '.join(missing_cols)}"
        )


def _level_sql(column: str) -> str:
    return f"coalesce(cast({column} AS string), '{MISSING}')"


def _fit_scales(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    if not columns:
        return {}
    agg_exprs = (
        f"array(avg({name}), stddev_pop({name}), min({name}), max({name}))"
        for name in columns
    )
    stats = train.selectExpr(*map(zero_filled, columns)).selectExpr(*agg_exprs).first()
    return {
        name: (min_value or 0.0, 1.0) if min_value == max_value else (mean, stddev)
        for name, (mean, stddev, min_value, max_value) in zip(columns, stats)
    }


def _fit_levels(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, list[str] | LevelTable]:
    if not columns:
        return {}
    distinct_df = unpivot_to_segments(
        train.selectExpr(*(f"{_level_sql(name)} AS {name}" for name in columns)),
        columns,
    ).distinct()
    level_rows = sorted(
        top_per_group(
            distinct_df,
            ["dimension"],
            [F.asc("segment")],
            MAX_LISTED_LEVELS + 1,
            "place",
        ).collect()
    )

    def get_levels(name: str) -> list[str] | LevelTable:
        collected_levels = [level for column, level, _ in level_rows if column == name]
        if len(collected_levels) <= MAX_LISTED_LEVELS:
            return collected_levels
        levels_df = train.selectExpr(f"{_level_sql(name)} AS level").distinct()
        return LevelTable(*with_position(levels_df, [F.asc("level")], "place"))

    return {name: levels for name in columns if (levels := get_levels(name))}
