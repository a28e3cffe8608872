"""Text file output for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import ship_by_value


def write_text_batch(rows: DataFrame, column: str, path: str, batch_id: int) -> None:
    """Write one micro-batch's texts as UTF-8 text files under ``path/batch=<id>``.

    A replayed batch overwrites its own folder, so a restart never duplicates
    or loses reports.
    """
    rows.select(column).write.mode("overwrite").text(f"{path.rstrip('/')}/batch={batch_id}")


def print_rows(rows: DataFrame, column: str, label: str | None = None) -> None:
    """Print every text of ``column`` on the standard output of the task holding it.

    Like a print sink on each worker, this never gathers the rows on the
    driver; an optional label prefixes every text.
    """
    prefix = "" if label is None else f"{label}> "

    def show(partition) -> None:
        for row in partition:
            print(f"{prefix}{row[0]}", flush=True)

    ship_by_value(__name__)
    rows.select(column).foreachPartition(show)
