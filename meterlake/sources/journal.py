"""An append-only log of small records, such as table versions or run attempts."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from meterlake.sources.storage import Folder


class Journal:
    """Immutable JSON records, numbered from 1 and stored one per file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._known = 0

    def __len__(self) -> int:
        """Count the records by exponential search, since a streaming job produces too many files to list."""
        step = 1
        while step:
            if self._folder.has(_file_name(self._known + step)):
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def __iter__(self) -> Iterator[dict[str, Any]]:
        return (self.read(number) for number in range(1, len(self) + 1))

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_file_name(number)))

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Write a record. Raises ``FileExistsError`` if another writer has already used the number."""
        self._folder.create_text(_file_name(number), json.dumps(record))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
