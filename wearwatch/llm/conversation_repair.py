"""Repair conversations at minimum edit cost so that user and assistant alternate after an optional system prompt.

Spark sorts the turns, detects their faults and applies the edits. The parser receives only one character per turn. A
typical conversation is shuffled once. A long one is split into parts that are parsed in parallel, and only a fixed-size
summary of each part is aggregated to choose among the parts' repairs.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    expr,
    lit,
    posexplode,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wearwatch.functions.columns import summarise, with_expressions
from wearwatch.llm.batches import use_small_batches, sanitize_text
from wearwatch.llm.repair_grammar import (
    VALID_TRANSITIONS,
    MUST_DELETE,
    OTHER_ROLE,
    ROLES,
    SYMBOLS,
    EditCosts,
    Repair,
    RepairParser,
)
from wearwatch.operators.joins import attach
from wearwatch.operators.series import (
    ROW_NO,
    Layout,
    SplitSeries,
    apply_by_series,
    lag_column_name,
    running_min,
)
from wearwatch.sources.scratch import materialize

_FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *_FAULTS, "illegal", "cost")

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_EDITS_TYPE = "struct<cost: bigint, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"
_SUMMARY_TYPE = "array<struct<symbol: int, cost: bigint, place: int>>"
_CHOICES_TYPE = "array<struct<symbol: int, appended: string>>"
# Each audit and symbol in a part summary is encoded as one character, offset from this code point.
_FIRST_LETTER = ord("a")


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    key: str = "conv_id",
    part_turns: int = 1024,
) -> DataFrame:
    """Repair the conversations in a DataFrame with the key column, ``turn``, ``role`` and ``text``.

    Turns are sorted by ``turn`` (nulls first), then by role and text. A turn's fault is the first that applies:
    ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (does not
    end in ``.``, ``!`` or ``?``). Edits keep a turn (K), change its role (R), delete it (D) or insert an empty turn
    (I). Blank and duplicate turns must be deleted. Ties on cost are broken by the smallest audit string.

    The result has one row per ``part`` of up to ``part_turns`` turns. Most conversations fit in one part, marked
    ``is_whole``. Each row holds the repaired ``turns``, the ``audit`` string of edits and their ``cost``, plus counts
    of each fault, missing turn numbers (``gaps``) and ``illegal`` role transitions. See ``repaired_turns`` and
    ``repair_report``.

    Roles are identified by their first letter. A null role or text is treated as empty, rows with a null key form one
    conversation, and repeated rows count as duplicates. Texts of any length are processed in full, extra columns are
    ignored, and empty input returns no rows.
    """
    # Wrap the key in a struct for null-safe equality.
    conversation = struct(col(key).alias("id")).alias("conversation")
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    clean_df = turns_df.select(conversation, col("turn").cast("bigint"), *text_cols)

    def compute_edits(layout: Layout, df: DataFrame) -> DataFrame:
        parts_df = _split_into_parts(_with_faults(layout, df), part_turns)
        if isinstance(layout, SplitSeries):
            return _select_edits_across_parts(materialize(parts_df), costs).withColumn(
                "is_whole", lit(False)
            )
        edits = _apply_parser_udf(
            costs, _compute_conversation_edits, _EDITS_TYPE, "terminals"
        )
        return parts_df.withColumns({"edits": edits, "is_whole": lit(True)})

    source_expr = "get(turns, step.source)"
    turn_expr = (
        f"struct({source_expr}.turn AS turn, coalesce(step.role, {source_expr}.role) AS role, "
        f"coalesce({source_expr}.text, '') AS text, step.edit AS edit)"
    )
    exprs = {
        "cost": "edits.cost",
        "audit": "edits.audit",
        "turns": f"transform(edits.steps, step -> {turn_expr})",
    }
    edited_df = with_expressions(
        apply_by_series(
            compute_edits, clean_df, keys=["conversation"], longest_whole=part_turns
        ),
        exprs,
    )
    return edited_df.select(
        col("conversation.id").alias(key),
        "part",
        "is_whole",
        *_COUNT_COLUMNS,
        "audit",
        "turns",
    )


def repaired_turns(repairs_df: DataFrame, key: str = "conv_id") -> DataFrame:
    """Explode repairs to one row per turn; ``part`` and ``place`` give the order. Inserted turns have null ``turn``."""
    exploded_df = repairs_df.select(
        key, "part", posexplode("turns").alias("place", "repaired")
    )
    return exploded_df.select(key, "part", "place", "repaired.*")


def repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None, key: str = "conv_id"
) -> DataFrame:
    """Return each conversation's counts, ``audit`` and the SHA-256 digest of its repaired ``role:text`` lines.

    Conversations in ``expected_df`` that have no turns get zero counts, an empty audit and the digest of empty input.
    Hashing is sequential, so each long conversation is streamed through a single task, one part at a time.
    """
    use_small_batches(repairs_df.sparkSession)
    lines = expr("transform(turns, each -> concat(each.role, ':', each.text))")
    parts_df = repairs_df.withColumns(
        {"conversation": struct(col(key).alias("id")), "lines": array_join(lines, "\n")}
    )
    whole_df = parts_df.where("is_whole").select(
        "conversation", *_COUNT_COLUMNS, "audit", sha2("lines", 256).alias("digest")
    )

    split_df = parts_df.where("NOT is_whole")
    agg_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    agg_exprs["audit"] = (
        "array_join(array_sort(collect_list(struct(part, audit))).audit, '')"
    )
    sorted_df = split_df.repartition("conversation").sortWithinPartitions(
        "conversation", "part"
    )
    schema = whole_df.select("conversation", "digest").schema
    digests_df = sorted_df.select("conversation", "lines").mapInArrow(
        partial(_hash_conversations, to_arrow_schema(schema)), schema
    )
    report_df = whole_df.unionByName(
        summarise(split_df, ["conversation"], agg_exprs).join(
            digests_df, "conversation"
        )
    )

    if expected_df is not None:
        expected_keys_df = expected_df.select(
            struct(col(key).alias("id")).alias("conversation")
        ).distinct()
        defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
            "audit": "",
            "digest": hashlib.sha256().hexdigest(),
        }
        report_df = report_df.join(expected_keys_df, "conversation", "full").fillna(
            defaults
        )
    return report_df.select("conversation.id", *_COUNT_COLUMNS, "audit", "digest").toDF(
        key, *_COUNT_COLUMNS, "audit", "repaired_sha256"
    )


def _with_faults(layout: Layout, df: DataFrame) -> DataFrame:
    """Add each turn's row number within its conversation, its ``fault``, and the previous turn number and role."""
    numbered_df = layout.numbered(
        df, ["conversation"], ["turn", "role", "text"], {"turn": 1, "role": 1}
    )
    content_exprs = {
        "content": "unhex(sha2(concat(octet_length(role), ':', role, text), 256))",
        "ending": f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1)",
    }
    hashed_df = layout.settle(with_expressions(numbered_df, content_exprs))
    first_seen_df = layout.scan(
        hashed_df,
        ["conversation", "content"],
        [ROW_NO],
        {"first_no": running_min(ROW_NO)},
    )
    fault_expr = (
        f"CASE WHEN ending = '' THEN 'blank' WHEN {ROW_NO} > first_no THEN 'duplicate' "
        "WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"
    )
    return with_expressions(first_seen_df, {"fault": fault_expr})


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Aggregate to one row per part, with its sorted ``turns``, their ``terminals`` and the count of each issue."""
    role_code = f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    terminal = f"CASE WHEN fault IS NULL THEN {role_code} WHEN fault = 'truncated' THEN upper({role_code}) END"
    transition = f"concat(left({lag_column_name('role', 1)}, 1), left(role, 1))"
    agg_exprs = {
        "gaps": f"sum(greatest(turn - {lag_column_name('turn', 1)} - 1, 0))",
        **{fault: f"count_if(fault = '{fault}')" for fault in _FAULTS},
        "illegal": f"count_if({transition} NOT IN {VALID_TRANSITIONS})",
        "turns": f"sort_array(collect_list(struct({ROW_NO}, turn, role, text, terminal)))",
    }
    turn_exprs = {
        "part": f"int(({ROW_NO} - 1) div {part_turns})",
        "terminal": f"coalesce({terminal}, '{MUST_DELETE}')",
    }
    parts_df = summarise(
        with_expressions(df, turn_exprs), ["conversation", "part"], agg_exprs
    )
    return parts_df.withColumn("terminals", array_join("turns.terminal", ""))


def _select_edits_across_parts(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``edits`` to each part of a long conversation, based on the optimal repair of the whole conversation."""
    summary = _apply_parser_udf(
        costs, _summarise_part, _SUMMARY_TYPE, "terminals"
    ).alias("summary")
    agg_exprs = {"summaries": "array_sort(collect_list(struct(part, summary))).summary"}
    summaries_df = summarise(
        parts_df.select("conversation", "part", summary), ["conversation"], agg_exprs
    )
    choices = posexplode(
        _apply_parser_udf(costs, _choose_symbols, _CHOICES_TYPE, "summaries")
    ).alias("part", "choice")
    joined_df = attach(
        parts_df, summaries_df.select("conversation", choices), ["conversation", "part"]
    )
    edits = _apply_parser_udf(
        costs,
        partial(_compute_part_edits, costs=costs),
        _EDITS_TYPE,
        struct("terminals", "choice.*"),
    )
    return joined_df.withColumn("edits", edits).drop("choice")


def _apply_parser_udf(
    costs: EditCosts, func: Callable, return_type: str, input_col: Column | str
) -> Column:
    """Apply ``func(parser, value)`` to each value of a column. Each task reuses one parser and its parse chart."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = RepairParser(costs)
        for values in batches:
            yield pa.array(
                [func(parser, value) for value in values.to_pylist()], arrow_type
            )

    return arrow_udf(apply, data_type)(input_col)


def _compute_conversation_edits(parser: RepairParser, terminals: str) -> tuple:
    return _as_edits(parser.repair(terminals))


def _summarise_part(parser: RepairParser, terminals: str) -> list[tuple]:
    """Return a part's chart cell with each audit string replaced by its rank within the cell."""
    cell = parser.parse(terminals)
    audits = sorted(repair.audit for repair in cell.values())
    return [
        (SYMBOLS.index(symbol), repair.cost, audits.index(repair.audit))
        for symbol, repair in cell.items()
    ]


def _choose_symbols(parser: RepairParser, summaries: list[list[dict]]) -> list[tuple]:
    """Return each part's symbol in the conversation's optimal parse, and the roles inserted after the last part."""
    cells = [
        {
            SYMBOLS[symbol]: Repair(
                cost, chr(_FIRST_LETTER + rank), chr(_FIRST_LETTER + symbol)
            )
            for symbol, cost, rank in map(dict.values, summary)
        }
        for summary in summaries
    ]
    encoded = parser.finish(cells).roles
    *symbols, last_symbol = (
        ord(char) - _FIRST_LETTER for char in encoded[: len(cells)]
    )
    return [*((symbol, "") for symbol in symbols), (last_symbol, encoded[len(cells) :])]


def _compute_part_edits(parser: RepairParser, part: dict, costs: EditCosts) -> tuple:
    (cost, audit, roles), appended = (
        parser.parse(part["terminals"])[SYMBOLS[part["symbol"]]],
        part["appended"],
    )
    return _as_edits(
        Repair(
            cost + costs.insert * len(appended),
            audit + "I" * len(appended),
            roles + appended,
        )
    )


def _as_edits(repair: Repair) -> tuple:
    """Convert a repair to ``(cost, audit, steps)``, with each output turn's edit, source index and new role, if any."""
    indices = count()
    sources = [(edit, None if edit == "I" else next(indices)) for edit in repair.audit]
    output_turns = zip(
        (source for source in sources if source[0] != "D"), repair.roles, strict=True
    )
    steps = [
        (edit, index, None if edit == "K" else ROLES[role])
        for (edit, index), role in output_turns
    ]
    return repair.cost, repair.audit, steps


def _hash_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 digest of each conversation's lines. Input must be sorted by conversation and part."""

    def hash_parts(parts: Iterator[dict]) -> str:
        hasher = hashlib.sha256()
        for index, lines in enumerate(filter(None, map(itemgetter("lines"), parts))):
            hasher.update((f"\n{lines}" if index else lines).encode())
        return hasher.hexdigest()

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()),
        itemgetter("conversation"),
    )
    for rows in batched(
        (
            {"conversation": key, "digest": hash_parts(parts)}
            for key, parts in conversations
        ),
        1024,
    ):
        yield pa.RecordBatch.from_pylist(rows, schema)
