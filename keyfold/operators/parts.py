"""Tables made of parts that are replaced together, one version after another.

A writer stores new parts in a folder of their own and then publishes a small
version file, which names the folder of every part.  The file appears in one
step, so readers see the old version or the new one, never a mix, and a writer
that stops half-way leaves the old version in place.  Versions are numbered by
their writer.  Publishing a number again does nothing, so a replayed stream
batch is harmless.

Layout: ``_versions/<number>.json`` and ``data/<number>-<unique>/part=<name>/``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfold.sources.files import folder_sizes, read_small_file, remove, write_small_file
from keyfold.sources.layout import clustered

READABLE = 10  # replaced parts stay readable for this many versions


@dataclass(frozen=True)
class Version:
    number: int = -1
    parts: dict[str, str] = field(default_factory=dict)  # part -> folder
    sizes: dict[str, int] = field(default_factory=dict)  # part -> bytes
    note: dict = field(default_factory=dict)  # what the writer wants to remember


class PartTable:
    """The table at ``path``, whose rows have ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: dict[str, int] = {}  # files and folders made by this object -> last version that needs them

    def newest(self) -> Version:
        """The version that readers see now; number -1 and no parts before the first."""
        names = [n for n in folder_sizes(self.spark, f"{self.path}/_versions") if not n.startswith(".")]
        return Version(**json.loads(read_small_file(self.spark, f"{self.path}/_versions/{max(names)}"))) if names else Version()

    def read(self, version: Version, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of ``version``, or of some of its parts; parts that it lacks have none."""
        wanted = sorted(version.parts if parts is None else set(parts) & version.parts.keys())
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/data/{version.parts[p]}" for p in wanted]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def publish(self, number: int, rows: DataFrame, part: Column, replaced: Collection[str], keys: Collection[str],
                note: dict | None = None) -> Version:
        """Make ``rows`` the new content of the parts ``replaced`` and of all others that they fall into.

        ``part`` names each row's part.  Parts in ``replaced`` that get no row disappear.
        """
        old = self.newest()
        if number <= old.number:
            return old
        folder = f"{number}-{uuid.uuid4().hex}"
        placed = rows.select(*self.schema.names, part.cast("string").alias("part"))
        clustered(placed, ["part"], list(keys)).write.partitionBy("part").parquet(f"{self.path}/data/{folder}")
        stored = {unquote(name.removeprefix("part=")): (f"{folder}/{name}", size)
                  for name, size in folder_sizes(self.spark, f"{self.path}/data/{folder}").items() if name.startswith("part=")}
        kept = old.parts.keys() - set(replaced) - stored.keys()
        new = Version(number, {p: old.parts[p] for p in kept} | {p: f for p, (f, _) in stored.items()},
                      {p: old.sizes[p] for p in kept} | {p: size for p, (_, size) in stored.items()}, note or {})
        name = f"_versions/{number:019d}.json"
        write_small_file(self.spark, f"{self.path}/{name}", json.dumps(new.__dict__))
        self._made |= {name: number, f"data/{folder}": number}
        self._tidy(new)
        return new

    def _tidy(self, newest: Version) -> None:
        """Remove what this object made and no version has needed for a while."""
        needed = {f"data/{folder.partition('/')[0]}" for folder in newest.parts.values()}
        self._made |= {path: newest.number for path in needed & self._made.keys()}
        for path in [p for p, last in self._made.items() if last <= newest.number - READABLE]:
            remove(self.spark, f"{self.path}/{path}")
            del self._made[path]
