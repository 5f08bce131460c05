"""The queries' results stated in plain DuckDB SQL, as readable definitions that the tests hold the jobs to.

A statement lives in ``<subpackage>/sql/<name>.sql``. It reads the source tables by
their names, and other statements that its first line lists as ``-- uses: a, b``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"-- uses: (.+)")


def statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """The files of all statements by name, including those in further folders."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {
        file.stem: file for folder in folders for file in sorted(folder.glob("*.sql"))
    }


def build_standalone_sql(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """One self-contained statement, with everything that it uses as common table expressions."""
    files = statement_files(extra_folders)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        if part not in parts:
            text = files[part].read_text(encoding="utf-8")
            uses = _USES_DIRECTIVE.match(text)
            for used in uses[1].split(", ") if uses else []:
                include(used)
            parts[part] = text

    include(name)
    definitions = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
