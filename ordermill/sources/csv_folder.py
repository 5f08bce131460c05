"""Ingest a folder of raw CSV exports into typed Parquet tables."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.numbers import parse_integer_sql
from ordermill.session import run_concurrently
from ordermill.sources import versions
from ordermill.sources.csv_layouts import (
    OPENS_QUOTE,
    CsvLayout,
    detect_file_layouts,
    escape_glob_paths,
)
from ordermill.sources.folder import Folder
from ordermill.sources.schemas import RAW_SCORES_TABLE, SOURCE_TABLES, to_ddl

logger = logging.getLogger(__name__)

# RFC 4180: a quote is escaped by doubling it, and a quoted field may span lines.
CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"'}
_MALFORMED = "_malformed_record"
_SCORE = "review_score"


@dataclass(frozen=True)
class IngestResult:
    """The ingestion result for one file or subfolder of the export."""

    source: str
    table: str | None = None
    loaded: int = 0
    quarantined: int = 0
    skipped_because: str | None = None
    skipped_files: Mapping[str, str] = field(default_factory=dict)
    damaged_files: Sequence[str] = ()


def ingest_csv_folder(
    source: Folder, output: Folder, aliases: Mapping[str, str] | None = None
) -> Folder:
    """Load every table found in ``source`` and return the published version, which Marketplace can open.

    Each table is read from a file or subfolder of the same name; ``aliases`` maps other names,
    without extension, to table names. Columns are matched by each file's header, so they can be in
    any order and missing ones become null. Unknown and unreadable files are skipped entirely with a
    warning, malformed records go to ``quarantine/``, and ``report.json`` lists both.

    Files are split across tasks and parsed line by line, unless they contain quoted multiline fields.
    A file with an unclosed quote is reported as damaged and also parsed line by line, so the
    quote invalidates only its own line rather than the rest of the file. Raw review score values
    are also counted, so that a strict report can list those that failed to load.
    """
    if not source.exists():
        raise FileNotFoundError(f"CSV folder {source.path} does not exist")
    table_by_export = {
        export: _table_name(export, aliases or {}) for export in source.children()
    }
    known_tables = [
        table for table in table_by_export.values() if table in SOURCE_TABLES
    ]
    if duplicates := sorted(
        {table for table in known_tables if known_tables.count(table) > 1}
    ):
        raise ValueError(
            f"{source.path} holds more than one export of {', '.join(duplicates)}"
        )
    with versions.publish(output) as version:
        load_jobs = [
            partial(_load, export, table, version)
            for export, table in table_by_export.items()
        ]
        results = run_concurrently(source.spark, *load_jobs)
        if not any(result.table for result in results):
            raise FileNotFoundError(f"no readable marketplace table in {source.path}")
        version.write_json("report.json", [asdict(result) for result in results])
    return version


def _table_name(export: Folder, aliases: Mapping[str, str]) -> str:
    stem = export.name.partition(".")[0]
    return aliases.get(stem, stem)


def _load(export: Folder, table: str, version: Folder) -> IngestResult:
    if table not in SOURCE_TABLES:
        logger.warning("skipping %s: no source table has this name", export.path)
        return IngestResult(
            export.name, skipped_because="no source table has this name"
        )
    table_schema = SOURCE_TABLES[table]
    paths_by_layout = defaultdict(list)
    skipped_files = {}
    for path, layout in detect_file_layouts(
        export.spark, export.files(), table_schema
    ).items():
        if isinstance(layout, CsvLayout):
            paths_by_layout[layout].append(path)
        else:
            logger.warning("skipping %s: %s", path, layout)
            skipped_files[path] = layout
    if not paths_by_layout:
        return IngestResult(
            export.name,
            skipped_because="it holds no readable file",
            skipped_files=skipped_files,
        )
    damaged_files = [
        path
        for layout, paths in paths_by_layout.items()
        if layout.damaged
        for path in paths
    ]
    for path in damaged_files:
        logger.warning(
            "%s is damaged: a quote never closes, so it is read line by line", path
        )

    columns = (
        {**table_schema, _SCORE: "string"} if _SCORE in table_schema else table_schema
    )
    df = reduce(
        DataFrame.union,
        (
            _read(export.spark, paths, layout, columns)
            for layout, paths in paths_by_layout.items()
        ),
    )
    if _SCORE in table_schema:
        score_groups = df.filter(F.col(_SCORE) != "").groupBy(
            F.col(_SCORE).alias("score_text")
        )
        write_score_counts = partial(
            version.write_table,
            RAW_SCORES_TABLE,
            score_groups.agg(F.count("*").alias("n")),
        )
        counts, _ = run_concurrently(
            export.spark,
            partial(_write, _parse_scores(df), table, version),
            write_score_counts,
        )
    else:
        counts = _write(df, table, version)
    return IngestResult(
        export.name,
        table,
        **counts,
        skipped_files=skipped_files,
        damaged_files=damaged_files,
    )


def _write(df: DataFrame, table: str, version: Folder) -> dict[str, int]:
    is_malformed = F.col(_MALFORMED).isNotNull()
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count_if(~is_malformed).alias("loaded"),
        F.count_if(is_malformed).alias("quarantined"),
    )
    version.write_table(table, observed_df.filter(~is_malformed).drop(_MALFORMED))
    if quarantined_count := observation.get["quarantined"]:
        logger.warning(
            "quarantining %d malformed records of %s", quarantined_count, table
        )
        (version / "quarantine").write_table(
            table, df.filter(is_malformed).withColumnRenamed(_MALFORMED, "record")
        )
    return observation.get


def _read(
    spark: SparkSession,
    paths: Sequence[str],
    layout: CsvLayout,
    columns: Mapping[str, str],
) -> DataFrame:
    """Read the given columns from files that share a layout, keeping the raw text of each malformed record."""
    header = layout.header
    names = [
        name if name in columns and name not in header[:i] else f"_unused_{i}"
        for i, name in enumerate(header)
    ]
    schema = to_ddl(
        {name: columns.get(name, "string") for name in [*names, _MALFORMED]}
    )
    options = {
        **CSV_DIALECT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _MALFORMED,
    }
    if layout.damaged:
        line = F.col("value")
        parsed = F.from_csv(line, schema, options)
        validated = parsed.withField(
            _MALFORMED,
            F.when(line.rlike(OPENS_QUOTE), line).otherwise(parsed[_MALFORMED]),
        )
        lines_df = spark.read.text(escape_glob_paths(paths)).filter(
            ~line.isin("", layout.header_line)
        )
        df = lines_df.select(F.inline(F.array(validated)))
    else:
        df = (
            spark.read.schema(schema)
            .options(**options)
            .csv(escape_glob_paths(paths), multiLine=layout.multi_line)
        )
    select_exprs = [
        name if name in header else f"cast(null AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    ]
    return df.selectExpr(*select_exprs, _MALFORMED)


def _parse_scores(df: DataFrame) -> DataFrame:
    """Parse scores such as '4' and '4.0' as integers; any other non-empty value marks the record as malformed."""
    score = F.expr(parse_integer_sql(_SCORE))
    csv_record = F.to_csv(F.struct(*df.columns[:-1]), {"escape": '"'})
    malformed_record = F.coalesce(
        _MALFORMED, F.when((F.col(_SCORE) != "") & score.isNull(), csv_record)
    )
    return df.withColumns({_SCORE: score, _MALFORMED: malformed_record})
