"""Small, synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerfline.sources.tables import table_path
from tests.builders import make_df

SYLLABLES = "an be co dé en fo gi ha ïn jo ka lu mi no ñu pe qui ro su ta ul ve wo xa yo ßu".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "FOUND",
    "doc_rank",
    "doc_hash",
    "place",
    "start",
    "a.b",
]


def generate_sentence(seed: int, num_words: int) -> str:
    """Generate a sentence of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10_000)}"
    return " ".join(words)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id bigint, text string", rows)


# Null and duplicate IDs, a duplicate row, and duplicate, null, empty, blank or very long texts.
EDGE_CASE_ROWS = [
    (1, generate_sentence(1, 60)),
    (1, generate_sentence(1, 60)),
    (1, generate_sentence(2, 60)),
    (2, generate_sentence(1, 60)),
    (None, generate_sentence(2, 60)),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \n\t\n"),
    (6, generate_sentence(3, 70_000)),
    (-7, "x"),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build ``EDGE_CASE_ROWS`` with a ``row`` index, mostly null sources and ``CLASHING_COLUMNS``."""
    extra_schema = ", ".join(f"{name} string" for name in CLASHING_COLUMNS)
    return make_df(
        spark,
        f"doc_id bigint, text string, source string, n_chars bigint, row int, {extra_schema}",
        [
            (
                doc_id,
                text,
                "web" if doc_id == 1 else None,
                None,
                index,
                *CLASHING_COLUMNS,
            )
            for index, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
        ],
    )


def collect_edge_case_results(result_df: DataFrame, column: str) -> list:
    """Collect ``column`` in ``EDGE_CASE_ROWS`` order, asserting all rows and clashing columns are preserved."""
    rows = sorted(result_df.collect(), key=lambda row: row["row"])
    assert [row["row"] for row in rows] == list(range(len(EDGE_CASE_ROWS)))
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return [row[column] for row in rows]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read ``columns`` from a stored table as tuples, sorted by the first column."""
    table = pq.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*table.to_pydict().values()))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component using a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
