"""Reference SQL for validating the jobs, covering the corpus queries expressible in plain SQL."""

from importlib.resources import files


def definition(name: str) -> str:
    """Return the DuckDB SQL for the named query. It expects views named after the tables."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
