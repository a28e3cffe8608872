"""Helpers to run a streaming job over files and close its last windows."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame

LINES_SCHEMA = "file_name string, line_no long, line string"
MESSAGES_SCHEMA = "topic string, part_no int, msg_offset long, kafka_ts timestamp, msg_key string, value string"
FAR_FUTURE_MS = 99_999_999_999_999


def drain(query) -> None:
    """Process everything available, including the batches that close windows."""
    for _ in range(3):
        query.processAllAvailable()


def append_files(frame: DataFrame, folder: str) -> None:
    frame.coalesce(1).write.mode("append").parquet(folder)


class FileRecorder:
    """A stand-in transport that records every call in files under a folder (made up for tests)."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return _Recording(os.path.join(self.folder, uuid.uuid4().hex))

    def calls(self) -> list[dict]:
        out = []
        for name in sorted(os.listdir(self.folder)):
            with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                out.extend(json.loads(line) for line in fh)
        return out


class _Recording:
    def __init__(self, path: str):
        self.path = path

    def _write(self, record: dict) -> None:
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(record) + "\n")

    def bulk(self, payload: str) -> None:
        self._write({"bulk": payload})

    def hset(self, name: str, mapping: dict) -> None:
        self._write({"hset": name, "mapping": mapping})
