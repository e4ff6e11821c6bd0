"""Reference SQL kept beside the jobs it checks.

Some jobs have a DuckDB statement, in a ``.sql`` file next to the module that implements
the job, that states the same result over the same tables (registered as views under
their table names). The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources

#: Packages whose folders hold reference statements.
_PACKAGES = ("newsprism.operators", "newsprism.sources", "newsprism.plans", "newsprism.streaming")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, from every ``<job>.sql`` file of the packages."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
