"""DuckDB reference queries that define the expected output of jobs with exact results.

Each query is stored next to its job as ``<job>.sql`` and reads the input tables by name. The
queries favour readability over speed, and tests compare the Spark jobs against them. ``${name}``
expands to the shared common table expressions in ``fragments/<name>.sql``.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_FRAGMENTS_DIR = _PLANS_DIR / "fragments"


def read_specs(directory: Path = _PLANS_DIR) -> dict[str, str]:
    """Return the queries under ``directory``, keyed by job name, with fragments expanded."""
    files = sorted(
        path for path in directory.rglob("*.sql") if path.parent != _FRAGMENTS_DIR
    )
    return {path.stem: _expand_fragments(path) for path in files}


def _expand_fragments(path: Path) -> str:
    statement = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_fragments(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        statement,
    )
