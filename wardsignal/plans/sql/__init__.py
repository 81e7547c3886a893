"""What the exact jobs return, stated in plain DuckDB SQL with the default study.

These statements are the tests' second opinion. They are written for clarity, with the all-pairs
joins and whole-group sorts that the jobs themselves avoid. A file names the other files it builds
on in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statement(name: str, *more_folders: Path) -> str:
    """The file ``<name>.sql`` as one self-contained statement over the source tables."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        paths = [folder / f"{part}.sql" for folder in (*more_folders, _SQL_DIR)]
        text = next(filter(Path.exists, paths), paths[-1]).read_text(encoding="utf-8")
        for used in " ".join(_USES_DIRECTIVE_PATTERN.findall(text)).split():
            if used not in parts:
                include(used)
        parts[part] = text

    include(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
