"""Reference implementations of the plans in DuckDB SQL, used by tests to compare results.

``<plan>.sql`` selects from the tables in the data directory and the CTEs in ``_shared.sql``.
"""

from importlib.resources import files

_SHARED_SQL_FILE = "_shared.sql"


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared CTEs."""
    shared_ctes = files(__name__).joinpath(_SHARED_SQL_FILE).read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements(package: str = __name__) -> dict[str, str]:
    """Load each plan's SQL file in ``package`` as a complete statement, keyed by plan name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files(package).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_SQL_FILE
    }
