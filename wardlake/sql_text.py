"""Loads the DuckDB reference queries, stored alongside the jobs, that independently define their results."""

import re
from pathlib import Path
from types import ModuleType

_PACKAGE_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ ([\w/]+) \}\}")


def load_sql(module: ModuleType, name: str) -> str:
    """Load ``<name>.sql`` next to ``module``, expanding package-relative includes such as ``{{ plans/x/y }}``."""
    return _expand_includes(Path(module.__file__).with_name(f"{name}.sql"))


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_PACKAGE_ROOT / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8"),
    )
