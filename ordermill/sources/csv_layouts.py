"""Pre-scan CSV files to check readability, detect headers and find unbalanced quotes."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
FILES_PER_PASS = 1000

_QUOTED = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED}"|[^",][^,]*+|)'
# Match lines that end inside a quoted field, start inside one, or both, respectively.
OPENS_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'
_CLOSES_QUOTE = rf'\A{_QUOTED}"(?:,{_FIELD})*+\z'
_STAYS_IN_QUOTES = rf'\A{_QUOTED}",(?:{_FIELD},)*+"{_QUOTED}\z'


@dataclass(frozen=True)
class CsvLayout:
    """Parsing settings for a CSV file. Files with the same layout are read together.

    A ``multi_line`` file has properly quoted line breaks in its records. A ``damaged`` file has an unclosed quote.
    """

    header_line: str
    multi_line: bool
    damaged: bool

    @property
    def header(self) -> list[str]:
        """The column names parsed from the header line."""
        return next(csv.reader([self.header_line.removeprefix(BYTE_ORDER_MARK)]))


def detect_file_layouts(
    spark: SparkSession, paths: Sequence[str], columns: Iterable[str]
) -> dict[str, CsvLayout | str]:
    """Map each path to its layout, or to a rejection reason if it is unreadable or no header matches ``columns``."""
    results: dict[str, CsvLayout | str] = dict.fromkeys(
        paths, "it has no header that names a column of the table"
    )
    for start in range(0, len(paths), FILES_PER_PASS):
        batch_paths = list(paths[start : start + FILES_PER_PASS])
        while batch_paths:
            try:
                layouts = _infer_layouts(
                    spark.read.text(escape_glob_paths(batch_paths)), columns
                ).collect()
            except (PySparkException, Py4JJavaError) as error:
                # ignoreCorruptFiles would silently load partial files, so exclude the failing path and retry.
                path_match = re.search(
                    r"FAILED_READ_FILE.*? file (\S+?)\.\s", str(error)
                )
                if (
                    not path_match
                    or (path := _normalise_uri(path_match[1])) not in batch_paths
                ):
                    raise
                batch_paths.remove(path)
                results[path] = "it cannot be read to its end"
            else:
                results.update(
                    {
                        _normalise_uri(path): CsvLayout(*layout)
                        for path, *layout in layouts
                    }
                )
                break
    return results


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def _normalise_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _infer_layouts(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one layout row per file with a header. A file may be split across any number of tasks."""
    header_pattern = rf'(?:\A{BYTE_ORDER_MARK}?|,)"?(?:{"|".join(columns)})"?(?:,|\z)'
    text = F.col("value")
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    line_flags_df = lines_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(text.contains("_") & text.rlike(header_pattern), text).alias("header"),
        F.monotonically_increasing_id().alias("line"),
        (
            text.contains('"')
            & text.rlike(OPENS_QUOTE)
            & (has_odd_quotes | ~text.rlike(_STAYS_IN_QUOTES))
        ).alias("opens"),
        (text.contains('"') & has_odd_quotes & text.rlike(_CLOSES_QUOTE)).alias(
            "closes"
        ),
    )
    conditions = {"opens": "opens", "closes": "closes", "either": "opens OR closes"}
    block_stats_df = line_flags_df.groupBy("path", "block", "header").agg(
        F.min("line").alias("line"),
        *(F.expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()),
    )
    file_stats_df = block_stats_df.groupBy("path").agg(
        F.expr("min_by(header, struct(block, line)) AS header"),
        *(F.sum(name).alias(name) for name in conditions),
    )
    # In a well-formed file, opening and closing lines alternate; some lines match both patterns.
    quotes_balanced = "either % 2 = 0 AND 2 * least(opens, closes) >= either"
    return file_stats_df.filter("header IS NOT NULL").selectExpr(
        "path",
        "header",
        f"opens > 0 AND {quotes_balanced}",
        f"opens > 0 AND NOT ({quotes_balanced})",
    )
