"""Plain SQL statements that state what some operators return.

Each ``<query>.sql`` beside the operator modules computes the same result as the
operator of that name, in portable SQL over the tables named as views (``vehicles``,
``drivers``, ``evaluations`` and the input batches). The tests run them on a separate
engine to cross-check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every operator that has a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
