"""Versioned upserts on plain Parquet."""

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.joins import Lookup
from wearwatch.sources.folders import (
    children,
    is_write_complete,
    read_json,
    size_in_bytes,
    write_json,
)
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import replace_table, create_small_dataframe

_RECENT_FILE = "_recent.json"


class _VersionRange(NamedTuple):
    """The inclusive range of versions whose changes are stored in one folder."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:010d}-from-{self.first}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one folder per upsert. Each key is read from the latest folder that contains it.

    An upsert writes only the changed keys and never modifies existing files, so the previous version stays readable
    if it is interrupted. Once there are ``max_folders``, the next upsert compacts the newer folders into its own. The
    compacted folders are no longer read after one more upsert, and can then be expired. ``compact`` enables Parquet
    encoding options suited to keys with many sorted rows.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_folders: int = 30
    compact: bool = False

    def create(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial version if the table has none. ``build_initial_df`` is only called in that case."""
        if not self._live_folders():
            self.upsert(build_initial_df())

    def next_version(self) -> int:
        """Return the version the next upsert will write, ignoring incomplete writes."""
        folders = self._live_folders()
        return folders[-1].last + 1 if folders else 0

    def read(
        self,
        before_version: float = math.inf,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before_version``. Later upserts don't affect the result.

        ``narrow`` is a filter that must keep or drop all rows of a key together. It is applied at scan time, so
        excluded keys are never shuffled.
        """
        folders = self._live_folders(before_version)
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        # The oldest folder is usually by far the largest, so shuffle at most its rows near the changed keys.
        df = narrow(self._scan(folders[:1]))
        if len(folders) > 1:
            changes_df, changed_keys = self._newest(narrow(self._scan(folders[1:])))
            df = changes_df.unionByName(changed_keys.drop_from(df, self.keys))
        return df.filter("NOT _cleared").drop("_version", "_cleared")

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete any other keys listed in ``clear``.

        Streams pass their batch ID as ``version``, which makes batch replays idempotent.
        """
        folders = self._live_folders()
        first_version = folders[-1].last + 1 if folders else 0
        version = first_version if version is None else version
        if version < first_version:
            return
        changes_df = with_expressions(df, {"_cleared": "false"})
        if clear is not None:
            changes_df = changes_df.unionByName(
                project(clear, self.keys, {"_cleared": "true"}),
                allowMissingColumns=True,
            )
        changes_df = with_expressions(changes_df, {"_version": f"{version}L"})
        if len(folders) >= self.max_folders:
            folders_to_compact = self._worth_merging(folders)
            changes_df, _ = self._newest(
                self._scan(folders_to_compact).unionByName(materialize(changes_df))
            )
            first_version = folders_to_compact[0].first
        folder_names = [
            folder.name for folder in (*folders, _VersionRange(version, first_version))
        ]
        # Write the manifest first so that it never omits a committed folder.
        write_json(self.spark, f"{self.path}/{_RECENT_FILE}", {"folders": folder_names})
        replace_table(changes_df, f"{self.path}/{folder_names[-1]}", self.compact)

    def _scan(self, folders: Sequence[_VersionRange]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _cleared boolean"
        )
        return reader.parquet(*(f"{self.path}/{folder.name}" for folder in folders))

    def _newest(self, df: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return the rows of each key's latest version, along with a lookup of those keys."""
        latest = Lookup(summarise(df, self.keys, {"_version": "max(_version)"}))
        return (
            latest.join_to(df, [*self.keys, "_version"], "left_semi").selectExpr(
                *df.columns
            ),
            latest,
        )

    def _worth_merging(
        self, folders: Sequence[_VersionRange]
    ) -> Sequence[_VersionRange]:
        """Select the folders to compact, skipping much larger older ones to limit write amplification."""
        sizes = [
            size_in_bytes(self.spark, f"{self.path}/{folder.name}")
            for folder in folders
        ]
        candidate_indices = (
            index
            for index, size in enumerate(sizes)
            if size <= 2 * sum(sizes[index + 1 :])
        )
        return folders[next(candidate_indices, -1) :]

    def _live_folders(self, before_version: float = math.inf) -> list[_VersionRange]:
        """Return the committed folders that cover all versions before ``before_version``, oldest first.

        The manifest lists the folders of the latest upsert and the version before it. A full directory listing is
        only needed to read an older version or when the manifest is missing.
        """
        manifest_names = self._recent_names()
        folders = self._covering(manifest_names, before_version)
        if folders and (
            folders[-1].last + 1 == before_version
            or folders[-1].name == manifest_names[-1]
        ):
            return folders
        return self._covering(
            [name for name in children(self.spark, self.path) if "-from-" in name],
            before_version,
        )

    def _recent_names(self) -> list[str]:
        # The read can fail if a concurrent upsert is replacing the manifest.
        with suppress(Py4JJavaError):
            if manifest := read_json(self.spark, f"{self.path}/{_RECENT_FILE}"):
                return manifest["folders"]
        return []

    def _covering(
        self, folder_names: Sequence[str], before_version: float
    ) -> list[_VersionRange]:
        live_folders: list[_VersionRange] = []
        for name in reversed(folder_names):
            folder = _VersionRange(*map(int, name.split("-from-")))
            if folder.last < before_version and is_write_complete(
                self.spark, f"{self.path}/{name}"
            ):
                live_folders.insert(0, folder)
                before_version = folder.first
        return live_folders
