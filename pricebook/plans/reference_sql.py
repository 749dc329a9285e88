"""SQL statements of what some jobs return, for checking them with an independent engine.

Each ``sql/<query>.sql`` states one job's result over the input tables, registered as views
under their own names. Shared common-table expressions live in ``sql/_<name>.sql`` and are
spliced in where a statement says ``/*<name>*/``. The statements are plain SQL that DuckDB
runs; the test suite compares each job's rows with them.
"""

from __future__ import annotations

import re
from importlib import resources

_MARKER = re.compile(r"/\*([a-z_]+)\*/")


def _read(name: str) -> str:
    return resources.files("pricebook.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(query: str) -> str:
    """The full SQL for ``query`` with its shared expressions spliced in."""
    text = _read(f"{query}.sql")
    return _MARKER.sub(lambda m: _strip_comments(_read(f"_{m.group(1)}.sql")).strip(), text)


def reference_sql() -> dict[str, str]:
    """Every stated query by name."""
    folder = resources.files("pricebook.plans").joinpath("sql")
    names = sorted(
        p.name[: -len(".sql")] for p in folder.iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {name: statement(name) for name in names}
