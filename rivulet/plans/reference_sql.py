"""Reference SQL for DuckDB, stating the results of some jobs independently of Spark.

Each ``<job>.sql`` file beside this module is plain SQL over the landed tables registered
as views under their names. Tests run it on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
