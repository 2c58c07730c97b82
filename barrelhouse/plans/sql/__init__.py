"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark plans.

Each ``<job>.sql`` holds the final query of one job over the raw extracts, which
are expected as tables or views named after them. Those in ``warehouse`` also
read the priced sales lines as ``priced`` and the product dimension as
``products``. ``raw_ctes.sql`` and ``warehouse_ctes.sql`` hold common table
expressions that they share.
"""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

SHARED = ("raw_ctes.sql",)


def _read(file: Traversable) -> str:
    return "\n".join(line for line in file.read_text(encoding="utf-8").splitlines() if not line.startswith("--")).strip()


def _queries(folder: Traversable, shared: tuple[str, ...]) -> dict[str, str]:
    ctes = ",\n".join(_read(resources.files(__package__).joinpath(name)) for name in shared)
    return {entry.name[:-4]: f"WITH {ctes}\n{_read(entry)}"
            for entry in sorted(folder.iterdir(), key=lambda p: p.name)
            if entry.name.endswith(".sql") and entry.name not in SHARED}


def reference_sql() -> dict[str, str]:
    """Job name -> complete query over the raw extracts."""
    return _queries(resources.files(__package__), SHARED[:1])


def warehouse_sql() -> dict[str, str]:
    """Job name -> complete query over the raw extracts, ``priced`` and ``products``."""
    return _queries(resources.files(__package__).joinpath("warehouse"), SHARED)
