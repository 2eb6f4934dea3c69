"""Size-limited console output."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(df: DataFrame, title: str, num_rows: int = PREVIEW_ROWS) -> None:
    """Fetch and print at most ``num_rows`` rows without truncating their values."""
    print(title)
    df.show(num_rows, truncate=False)


def report_count(label: str, count: int) -> None:
    """Print a running count with the current UTC timestamp."""
    print(
        f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} UTC  {label}: {count}",
        flush=True,
    )
