"""The current version of the stored tables, and changes that are published whole.

Jobs that change ``vehicles``, ``drivers`` or ``evaluations`` share one output folder, the
store. Its commit log names, for each table, the Parquet folders that hold its rows now.
A job writes its files first and a commit record last, so readers see all of a change
or nothing, even when it touches several tables. Nothing is overwritten or removed.

A store can be read like a folder of tables: ``read_table(spark, store, "drivers")`` gives
the committed rows. One writer at a time may change a store.

A stopped change leaves files but no commit. Run again, it finds its finished files by
their names and goes on from there, so ids given before the stop stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.storage import children, committed_attempt, version_name, write_once
from fleetlens.schemas import STORED_TABLES

_COMMIT_SCHEMA = "name string, parts array<string>, last_id long"


@dataclass(frozen=True)
class Entry:
    """What a commit says about one table: its folders and the largest id it knew of when
    rows were last removed. ``None`` if none ever were."""

    parts: tuple[str, ...]
    last_id: int | None = None


def latest_commit(spark: SparkSession, store: str) -> tuple[int, dict[str, Entry]]:
    """Number and content of the newest commit; ``(0, {})`` where there is none."""
    for name in reversed(children(spark, f"{store}/commits")):
        attempt = committed_attempt(spark, f"{store}/commits/{name}")
        if attempt is not None:
            rows = spark.read.schema(_COMMIT_SCHEMA).parquet(attempt).collect()
            return int(name), {r["name"]: Entry(tuple(r["parts"]), r["last_id"]) for r in rows}
    return 0, {}


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The Parquet folders that hold a stored table below ``root`` now."""
    entry = latest_commit(spark, root.rstrip("/"))[1].get(name)
    return list(entry.parts) if entry else [f"{root.rstrip('/')}/{name}.parquet"]


class Change:
    """A change of the stored tables in the store ``out``, made of one or more steps.

    It starts from the newest commit, or from the tables below ``root`` if there is none.
    Later steps see what earlier ones changed. ``commit`` publishes all of them at once.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, name: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.name = name
        number, entries = latest_commit(spark, self.out)
        self.number = number + 1
        self.entries = {t: Entry(tuple(table_parts(spark, root, t))) for t in STORED_TABLES} | entries
        self.resumed = False
        self.changed = False
        # Of each table: the folders whose ids are known, and the largest id so far.
        self._known_ids: dict[str, tuple[tuple[str, ...], int]] = {}
        self.begin(name)

    def begin(self, step: str) -> None:
        """Start a step; its outputs are named after the commit, the change and the step."""
        self.step = step
        self._version = "-".join(dict.fromkeys([version_name(self.number), self.name, step]))

    def table(self, name: str) -> DataFrame:
        """A stored table as the steps so far have left it."""
        return self.spark.read.schema(STORED_TABLES[name]).parquet(*self.entries[name].parts)

    def last_id(self, name: str) -> int:
        """The largest id ever given in a table, removed rows included. Only folders that this
        change hasn't looked at are read."""
        entry = self.entries[name]
        known, largest = self._known_ids.get(name, ((), entry.last_id or 0))
        new = [part for part in entry.parts if part not in known]
        if new:
            rows = self.spark.read.schema(STORED_TABLES[name]).parquet(*new)
            largest = max(largest, rows.agg(F.max(STORED_TABLES[name][0].name)).first()[0] or 0)
        self._known_ids[name] = (entry.parts, largest)
        return largest

    def write(self, label: str, df: DataFrame) -> DataFrame:
        """Write one of the step's outputs to ``<out>/<label>/``, or read what this change wrote
        there before it was stopped."""
        path = f"{self.out}/{label}/{self._version}"
        self.resumed |= committed_attempt(self.spark, path) is not None
        return write_once(df, path)

    def _part(self, label: str, df: DataFrame) -> str:
        self.write(label, df)
        self.changed = True
        return committed_attempt(self.spark, f"{self.out}/{label}/{self._version}")

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a stored table."""
        entry = self.entries[name]
        self.entries[name] = Entry((*entry.parts, self._part(f"{name}_added", rows)), entry.last_id)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows``, what is left of a stored table, in its place. Ids of removed rows stay taken."""
        last_id = self.last_id(name)
        self.entries[name] = Entry((self._part(name, rows),), last_id)
        self._known_ids[name] = (self.entries[name].parts, last_id)

    def _history(self, label: str) -> tuple[str, ...]:
        return self.entries.get(f"{self.step}/{label}", Entry(())).parts

    def judged(self, rows: DataFrame, label: str = "classified") -> DataFrame:
        """Write the step's judgement of a batch; its rows aren't judged again later."""
        part = self._part(label, rows)
        self.entries[f"{self.step}/{label}"] = Entry((*self._history(label), part))
        return self.spark.read.schema(rows.schema).parquet(part)

    def new_rows(self, batch: DataFrame, keys: list[str], label: str = "classified") -> DataFrame | None:
        """The rows of ``batch`` that this step has not judged in an earlier change; None if
        there are none."""
        earlier = self._history(label)
        if not earlier:
            return batch
        seen = self.spark.read.parquet(*earlier).select(*keys).distinct()
        batch = batch.join(seen, keys, "left_anti")
        started = committed_attempt(self.spark, f"{self.out}/{label}/{self._version}") is not None
        return batch if started or not batch.isEmpty() else None

    def judgements(self, label: str = "classified") -> DataFrame:
        """Everything this step has judged in the store so far."""
        return self.spark.read.parquet(*self._history(label))

    def judgement(self, batch: DataFrame, keys: list[str]) -> DataFrame:
        """How the rows with the keys of ``batch`` were judged, in this change or earlier."""
        rows = self.judgements()
        # The only batch of a new store is this one.
        if len(self._history("classified")) == 1 and self.changed:
            return rows
        return rows.join(batch.select(*keys).distinct(), keys, "left_semi")

    def new_changes(self, log: DataFrame) -> DataFrame | None:
        """The rows of a change log (by ``seq``) that this step has not applied yet; None if
        there are none. They count as applied once the change is committed."""
        applied = self.entries.get(self.step)
        if applied is not None:
            log = log.filter(F.col("seq") > F.lit(applied.last_id))
        if log.isEmpty():
            return None
        # Written first: a rerun after a stop goes up to the same change, even if more came in.
        last = self.write("applied_seq", log.agg(F.max("seq").alias("seq"))).first()["seq"]
        self.entries[self.step] = Entry((), last)
        return log.filter(F.col("seq") <= F.lit(last))

    def commit(self) -> None:
        """Publish every table the steps changed, if any."""
        if not self.changed:
            return
        rows = [(name, list(entry.parts), entry.last_id) for name, entry in self.entries.items()]
        record = self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
        write_once(record, f"{self.out}/commits/{version_name(self.number)}")
