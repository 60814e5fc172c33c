"""DataFrame operators, one module per business area.

Some operators ship a DuckDB statement of the same result (``<name>.sql``
beside the code) that the test suite compares them with.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = (__name__, "dispensary.streaming")


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for pkg in _PACKAGES for p in resources.files(pkg).iterdir()
                  if p.name.endswith(".sql"))
