"""Search-index output in bulk batches.

Documents carry their own id, so writing one again replaces it. Transport is
pluggable: ``client_factory`` is called once per task and must return an
object with ``bulk(payload: str) -> None``, which receives newline-delimited
bulk requests (an ``index`` action line followed by the document source).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, Row

from eventlens.session import ship_by_value


def bulk_payloads(docs: Iterable[Row], batch_size: int) -> Iterator[str]:
    """Group documents (index_name, doc_id, source) into bulk request bodies."""
    lines: list[str] = []
    count = 0
    for doc in docs:
        lines.append(json.dumps({"index": {"_index": doc["index_name"], "_id": doc["doc_id"]}}))
        lines.append(doc["source"])
        count += 1
        if count == batch_size:
            yield "\n".join(lines) + "\n"
            lines, count = [], 0
    if lines:
        yield "\n".join(lines) + "\n"


def index_documents(
    docs: DataFrame,
    client_factory: Callable[[], object],
    batch_size: int = 500,
) -> None:
    """Send every document to the index from the executors, ``batch_size`` per request."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    cols = docs.select("index_name", "doc_id", "source")

    def send(partition: Iterable[Row]) -> None:
        client = None
        for payload in bulk_payloads(partition, batch_size):
            if client is None:
                client = client_factory()
            client.bulk(payload)

    ship_by_value(__name__)
    cols.foreachPartition(send)
