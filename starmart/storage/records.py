"""An append-only log of numbered JSON records, used to persist commit history."""

import json
from bisect import bisect_left

from starmart.storage.files import Folder


class RecordLog:
    """A folder of records numbered consecutively from 1. The highest-numbered one is current."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty.

        Uses exponential search instead of a file listing, as streams grow the log without bound.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.has(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def get(self, number: int) -> dict:
        """Return the record with the given number."""
        return json.loads(self._folder.read_text(_file_name(number)))

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        number = self.last_number()
        return self.get(number) if number else None

    def add(self, record: dict) -> None:
        """Write a record under its ``number``; fail if another writer already used that number."""
        self._folder.create_text(
            _file_name(record["number"]), json.dumps(record, indent=1)
        )


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
