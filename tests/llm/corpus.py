"""Synthetic texts and brute-force helpers for the corpus tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wearwatch.llm.components import MAX_EDGES_CONFIG_KEY
from wearwatch.sources.scratch import BROADCAST_SETTING
from wearwatch.sources.tables import create_small_dataframe

SYLLABLES = {
    "north": "ka ke ki ko ku ta te ti to tu ra re ri ro ru sa se si so su nen".split(),
    "south": "bla ble bli blo mé mè mo mu que qui eau oux ain ion vil val vol".split(),
    "east": "жа жи зо зу ло ли ля мы ми ню но ны пре про ста сто щи".split(),
}


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    """Generate synthetic text in which short words recur often, with a period and newline after every twelfth word."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if index % 12 == 11 else " ") for index, word in enumerate(words)
    ).strip()


LONG_TEXT = generate_text("long", 200_000)
# Edge cases: null and blank texts, unusual Unicode, special tokens, and long or repetitive input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "word",
    "  Two   words ",
    "12345 !!! ###",
    "a\x00b   c d \x1c \x85",
    "😀 漢字かな交じり文 ǅ İ ẞ é J̌ ́x ΟΔΟΣ",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> �",
    "it's we'll don't 'quoted'",
    " " * 70 + "indented",
    "x" * 20_000,
    "again " * 5000,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions, numbering rows from 0 unless ``ids`` is given."""
    rows = zip(ids, texts, strict=True) if ids else enumerate(texts)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "score predicted kept rejected lang_pred n_words n_tokens ids shard slot row id node component component_id "
        "text_hash count arc place length offset piece family paragraph group vector _hash _salt _draw"
    )
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def strained(spark: SparkSession) -> SparkSession:
    """Create a session that forces the code paths for tables too large to broadcast or process in one task."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set(MAX_EDGES_CONFIG_KEY, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force_components(
    nodes: dict[int, object], has_edge: Callable
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each node's degree and component id (the smallest reachable id) by comparing all pairs."""
    edges = [
        pair
        for pair in combinations(nodes, 2)
        if has_edge(nodes[pair[0]], nodes[pair[1]])
    ]
    degrees = dict.fromkeys(nodes, 0)
    component_ids = {key: key for key in nodes}
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return degrees, component_ids
