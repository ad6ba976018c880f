"""Tables kept in numbered parts, any of which can be replaced without touching the others.

A write puts the files of the parts it changes in a new folder. It then stores a new list of
where each part lies, and readers follow the newest complete list. All changes of a write
therefore appear at once, and one that stops halfway leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyback.sources.store import Store

PART = "part"
LISTING = "part long, folder string, mark long"


class PartedTable:
    """A named table whose rows are dealt to parts by a whole number, their column ``part``.

    Only one job may write to a table at a time. The list of parts is read by the driver, so
    a part should hold many rows.
    """

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name

    def _listing(self) -> tuple[dict[int, str], int | None]:
        if not self.exists():
            return {}, None
        rows = self.store.load(f"{self.name}/parts").collect()
        return {r.part: r.folder for r in rows if r.part is not None}, rows[0].mark

    def exists(self) -> bool:
        return self.store.has(f"{self.name}/parts")

    def folders(self) -> dict[int, str]:
        """Where each part lies."""
        return self._listing()[0]

    def mark(self) -> int | None:
        """The mark of the last write; None before the first."""
        return self._listing()[1]

    def read(self, schema: T.StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given parts, or of all."""
        known = self.folders()
        wanted = [known[p] for p in (known if parts is None else parts) if p in known]
        if not wanted:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*wanted)

    def replace(self, rows: DataFrame, over: Iterable[int] | None = None, mark: int = 0, dealt: bool = False) -> None:
        """Put ``rows`` in place of the parts ``over``, or of the whole table.

        ``rows`` may be made from what they replace. A part of ``over`` without new rows goes.
        ``mark`` is stored with the list of parts; a stream keeps its last batch there. Rows are
        shuffled so that each part is in one task, unless they are ``dealt`` that way already.
        """
        folder = f"{self.store.path(self.name)}/data/{uuid.uuid4().hex}"
        (rows if dealt else rows.repartition(PART)).write.option("compression", "zstd").partitionBy(PART).parquet(folder)
        written = {int(f.split("=")[1]): f"{folder}/{f}" for f in self.store.listed(folder) if f.startswith(f"{PART}=")}
        kept = {} if over is None else {p: f for p, f in self.folders().items() if p not in set(over)}
        listed = [(p, f, mark) for p, f in sorted((kept | written).items())] or [(None, None, mark)]
        self.store.save(self.store.spark.createDataFrame(listed, LISTING).coalesce(1), f"{self.name}/parts")
