"""Expected-result SQL (DuckDB dialect) stating what the batch jobs return.

Each file is one self-contained statement over the landed tables, registered
as views named ``bars``, ``flows``, ``listings``, ``watchlist`` and
``investor_types``. The test suite runs them next to the Spark jobs.
"""

from importlib.resources import files


def load(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
