"""A merge-on-read table with one row per key, whose upsert cost scales with the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.sources import versions
from ordermill.sources.folder import Folder

# The stored data is mostly IDs, which Snappy cannot compress.
COMPRESSION = "zstd"
_ROWS = "rows"
_CHANGE_METADATA_FILE = "change.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table that writes each upsert as a delta layer and merges the deltas with the base layer on read.

    When there are more than ``compact_after`` layers, the newest are compacted. An older layer is included
    only if it is at most twice the combined size of the newer ones, so the base is not rewritten until the
    deltas reach half its size. Only one writer is supported at a time. An instance deletes the layers
    it wrote one compaction after they were superseded, giving in-flight readers time to finish.
    """

    folder: Folder
    key: str
    compact_after: int = 16
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, position: int) -> None:
        """Upsert whole rows, which must be unique by key. ``position`` records input progress, e.g. a batch ID."""
        layers = self._publish(df, position, self._note().get("layers", []))
        if len(layers) > self.compact_after:
            for name in self._written.difference(layers):
                (self.folder / name).remove()
                self._written.remove(name)
            sizes = [(self.folder / name).size() for name in layers]
            merge_count = 2
            while merge_count < len(layers) and sizes[merge_count] <= 2 * sum(
                sizes[:merge_count]
            ):
                merge_count += 1
            self._publish(
                self._overlaid(layers[:merge_count]).hint("rebalance"),
                position,
                layers[merge_count:],
            )

    def position(self) -> int | None:
        """Return the position of the last upsert, or None if there has been none."""
        return self._note().get("position")

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        layers = self._note().get("layers")
        if not layers:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        return self._overlaid(layers)

    def _overlaid(self, layers: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(
            (self.folder / layers[0]).read_json(_CHANGE_METADATA_FILE)["schema"]
        )
        reader = self.folder.spark.read.schema(schema)
        *deltas, base_df = (
            reader.parquet((self.folder / name).table_path(_ROWS)) for name in layers
        )
        if not deltas:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(age)) for age, df in enumerate(deltas)),
        )
        latest_df = (
            changes_df.groupBy(self.key)
            .agg(F.min_by(F.struct(*base_df.columns), "_age").alias("row"))
            .select("row.*")
        )
        unchanged_df = base_df.join(changes_df.select(self.key), self.key, "left_anti")
        return (latest_df if len(deltas) > 1 else deltas[0]).unionByName(unchanged_df)

    def _publish(
        self, df: DataFrame, position: int, older_layers: Sequence[str]
    ) -> list[str]:
        """Commit ``df`` as a new layer over ``older_layers`` and return all layer names, newest first."""
        with versions.publish(self.folder) as version:
            layers = [version.name, *older_layers]
            version.write_table(_ROWS, df, compression=COMPRESSION)
            version.write_json(
                _CHANGE_METADATA_FILE,
                {
                    "layers": layers,
                    "position": position,
                    "schema": df.schema.jsonValue(),
                },
            )
        self._written.add(version.name)
        return layers

    def _note(self) -> dict[str, Any]:
        version = versions.latest_version(self.folder)
        return version.read_json(_CHANGE_METADATA_FILE) if version else {}
