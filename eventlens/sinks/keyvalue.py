"""Key-value hash output: ``HSET hash field value``, last write per field wins.

Transport is pluggable: ``client_factory`` is called once per task and must
return an object with ``hset(hash_name: str, mapping: dict[str, str])``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row

from eventlens.session import ship_by_value


def write_hash(entries: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Write (hash, field, value) entries in pipelined batches from the executors.

    ``entries`` must hold at most one row per (hash, field), which the
    latest-value reduction guarantees; replaying the same entries writes the
    same values again and leaves the hash unchanged.
    """
    cols = entries.select("hash", "field", "value")

    def send(partition: Iterable[Row]) -> None:
        client = None
        pending: dict[str, dict[str, str]] = {}
        size = 0
        for row in partition:
            pending.setdefault(row["hash"], {})[row["field"]] = row["value"]
            size += 1
            if size >= batch_size:
                client = client or client_factory()
                for name, mapping in pending.items():
                    client.hset(name, mapping)
                pending, size = {}, 0
        if pending:
            client = client or client_factory()
            for name, mapping in pending.items():
                client.hset(name, mapping)

    ship_by_value(__name__)
    cols.foreachPartition(send)
