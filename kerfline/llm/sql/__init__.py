"""DuckDB SQL reference implementations of selected plans, used by tests to compare results."""

from importlib.resources import files


def statement(plan_name: str) -> str:
    """Return the reference SQL for the named plan, which queries the tables in a corpus folder."""
    return files(__name__).joinpath(f"{plan_name}.sql").read_text(encoding="utf-8")
