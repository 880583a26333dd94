"""Reference SQL kept beside the jobs it describes.

A `<query>.sql` file next to a job states in DuckDB SQL what that job returns, over the
same tables registered as views under their names. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def load_reference_sql(root: Path | str | None = None) -> dict[str, str]:
    """Map query name -> SQL text for every .sql file under `root` (default: this package)."""
    base = Path(root) if root is not None else PACKAGE_DIR
    return {p.stem: p.read_text() for p in sorted(base.rglob("*.sql"))}
