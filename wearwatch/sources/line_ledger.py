"""Track the lines ingested from delivered files so that no line is ingested twice."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearwatch.functions.columns import project, summarise, with_expressions
from wearwatch.operators.joins import KeySet
from wearwatch.sources.folders import latest_complete_partition
from wearwatch.sources.scratch import materialize
from wearwatch.sources.tables import replace_table

# Maximum number of identical lines that a single task has to sort.
_BLOCK_LINES = 2**16
_LINE_KEY = ["address", "line_no", "digest"]
_CONTENT_KEY = ["address", "digest"]
_DIGEST_EXPR = {"digest": "xxhash64(line_text)"}
_LINES_SCHEMA = "address string, line_no int, digest bigint, known_id bigint"
_FILES_SCHEMA = "address string, highest_id bigint, entry int"


@dataclass(frozen=True)
class LineIdRegistry:
    """A registry that identifies lines by file ``address`` and content, regardless of their position in the file.

    Appending to a file registers only the appended lines, and an older, truncated or sorted copy registers none. An
    edited or inserted line counts as new without affecting its neighbours. Duplicate lines keep separate IDs: the same
    content is registered as many times as it has appeared in any single copy of the file.

    The registry is a sequence of numbered entries. Each has one row per line, plus a file index that is written last.
    The index determines which entries a delivery must be compared with, so none are scanned if all its files are new.
    """

    spark: SparkSession
    path: str

    def last_entry(self) -> int:
        """Return the number of the latest committed entry, or 0 if there is none."""
        return latest_complete_partition(self.spark, f"{self.path}/files", "entry") or 0

    def highest_id(self) -> int:
        """Return the highest registered ``line_id``, or 0 if there is none."""
        return (
            self._files().selectExpr("coalesce(max(highest_id), 0)").first()[0]
            if self.last_entry()
            else 0
        )

    def identify(self, lines_df: DataFrame) -> DataFrame:
        """Add ``is_new`` to numbered lines with an ``address``, and restore the ``line_id`` of registered lines."""
        if (known_df := self._known_lines(lines_df)) is None:
            return with_expressions(lines_df, {"is_new": "true"})
        hashed_df = with_expressions(lines_df, _DIGEST_EXPR)
        joined_df = hashed_df.join(
            _add_moved_lines(known_df, hashed_df.select(*_LINE_KEY)), _LINE_KEY, "left"
        )
        identified_df = with_expressions(
            joined_df,
            {"line_id": "coalesce(known_id, line_id)", "is_new": "known_id IS NULL"},
        )
        return identified_df.select(*lines_df.columns, "is_new")

    def record(self, identified_df: DataFrame, entry_no: int) -> None:
        """Write the lines flagged ``is_new`` as an entry, overwriting any previous attempt at that entry."""
        new_df = project(
            identified_df.filter("is_new"),
            ["address", "line_no"],
            _DIGEST_EXPR | {"known_id": "line_id"},
        )
        written_df = replace_table(new_df, f"{self.path}/lines/entry={entry_no}")
        files_df = summarise(written_df, ["address"], {"highest_id": "max(known_id)"})
        replace_table(files_df, f"{self.path}/files/entry={entry_no}")

    def _known_lines(self, lines_df: DataFrame) -> DataFrame | None:
        """Return the registered lines for the files in ``lines_df``, or None if there are none."""
        if not self.last_entry():
            return None
        file_keys = KeySet(lines_df, "address")
        entries = (
            file_keys.select_from(self._files()).select("entry").distinct().collect()
        )
        paths = [f"{self.path}/lines/entry={row.entry}" for row in entries]
        return (
            file_keys.select_from(self.spark.read.schema(_LINES_SCHEMA).parquet(*paths))
            if paths
            else None
        )

    def _files(self) -> DataFrame:
        files_df = self.spark.read.schema(_FILES_SCHEMA).parquet(f"{self.path}/files")
        return files_df.filter(f"entry <= {self.last_entry()}")


def _add_moved_lines(known_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the registered lines, plus an extra row for each moved line at its current line number.

    Lines missing from their registered position are paired, in order, with unmatched lines of the same content.
    Line 1 is excluded because it is parsed as a header: a record previously on that line has not been loaded yet.
    """
    joined_df = with_expressions(current_df, {"is_present": "true"}).join(
        known_df, _LINE_KEY, "full"
    )
    unmatched_df = materialize(
        joined_df.filter("(is_present IS NULL OR known_id IS NULL) AND line_no > 1")
    )
    removed_df = unmatched_df.filter("is_present IS NULL").select(
        *_LINE_KEY, "known_id"
    )
    added_df = unmatched_df.filter("is_present").select(*_LINE_KEY)
    if removed_df.isEmpty() or added_df.isEmpty():
        return known_df
    moved_df = _rank_duplicate_lines(added_df).join(
        _rank_duplicate_lines(removed_df).drop("line_no"), [*_CONTENT_KEY, "copy_no"]
    )
    return known_df.unionByName(moved_df.drop("copy_no"))


def _rank_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``copy_no``, each line's rank among identical lines in its file. Rank in blocks to limit skew."""
    blocked_df = with_expressions(lines_df, {"block": f"line_no div {_BLOCK_LINES}"})
    block_key = [*_CONTENT_KEY, "block"]
    sizes_df = summarise(blocked_df, block_key, {"size": "count(*)"})
    offsets_df = project(
        sizes_df,
        block_key,
        {
            "n_before": "sum(size) OVER (PARTITION BY address, digest ORDER BY block) - size"
        },
    )
    copy_no_expr = "n_before + row_number() OVER (PARTITION BY address, digest, block ORDER BY line_no)"
    return project(
        blocked_df.join(offsets_df, block_key),
        lines_df.columns,
        {"copy_no": copy_no_expr},
    )
