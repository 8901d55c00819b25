"""Track completed steps so that an interrupted job can resume."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.sources.files import Location

logger = logging.getLogger(__name__)


def content_hash(rows: DataFrame) -> str:
    """Return an order-independent hash of the rows."""
    return str(rows.agg(F.expr("sum(CAST(xxhash64(*) AS decimal(28)))")).first()[0])


@dataclass(frozen=True)
class Journal:
    """Tracks step completion in one JSON file per step, named after the step's output.

    An entry is valid only for the ``signature`` it was written with, a hash of the inputs and
    settings. Rerunning a job after either changes therefore reruns the step. Entries also
    record the ``run`` number, if there is one.
    """

    spark: SparkSession
    folder: str
    signature: str = ""
    run: int | None = None

    def given(self, *dependencies: object) -> Journal:
        """Return a journal whose signature also includes ``dependencies``."""
        digest = hashlib.sha256(repr((self.signature, *dependencies)).encode())
        return replace(self, signature=digest.hexdigest()[:20])

    def step(self, name: str, func: Callable[[], Any]) -> Any:
        """Run ``func`` unless the step is complete, and return its result, which must be JSON-serializable."""
        entry = self._file(name).read_json()
        if entry.get("signature") == self.signature:
            logger.info("%s is already finished", name)
            return entry["result"]
        self.reopen(name)
        result = func()
        self.finish(name, result)
        return result

    def is_finished(self, name: str) -> bool:
        return self._file(name).read_json().get("signature") == self.signature

    def was_begun(self, name: str) -> bool:
        """Return whether the step has an entry, regardless of signature."""
        return self._file(name).exists()

    def result(self, name: str) -> Any:
        """Return the step's stored result, or None if it is not complete."""
        entry = self._file(name).read_json()
        return entry["result"] if entry.get("signature") == self.signature else None

    def run_of(self, name: str) -> int | None:
        """Return the number of the run that last completed the step, regardless of signature."""
        return self._file(name).read_json().get("run")

    def reopen(self, name: str) -> None:
        """Invalidate the step's entry, regardless of signature, before its output changes."""
        if (entry_file := self._file(name)).exists():
            entry_file.write_json({})

    def finish(self, name: str, result: Any = None) -> None:
        self._file(name).write_json(
            {"signature": self.signature, "run": self.run, "result": result}
        )

    def _file(self, name: str) -> Location:
        return Location(self.spark, f"{self.folder}/{name}.json")
