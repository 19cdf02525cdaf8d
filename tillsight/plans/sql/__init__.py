"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the
tests as independent oracles.  Tables are registered as views under their
names (``invoice_lines``, ``omni_customers``, ...)."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
