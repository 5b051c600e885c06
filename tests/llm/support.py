"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from staycourse.sources.tables import create_small_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zü ñe".split()
VOCABULARY = [*SYLLABLES, *(a + b for a in SYLLABLES for b in SYLLABLES)]
VOCABULARY += [
    word + suffix for word in VOCABULARY for suffix in ("lan", "rek", "mos", "tiv")
]
FREQUENCIES = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

CLASHING_NAMES = (
    "score",
    "label",
    "id",
    "block",
    "digest",
    "row",
    "kept",
    "task",
    "statistics",
    "license",
    "original",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies, as in natural language."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, FREQUENCIES, k=n_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): "one",
    1: None,
    2: "",
    3: " \t\n\r\x0b\x0c ",
    4: generate_text(4),
    5: "?!... --- \x00",
    6: "İstanbul ΣΊΣΥΦΟΣ é ́x 日本語のテキスト 😀 nbsp <|endoftext|> IT'S 3.14",
    7: "x" * 70_000,
    8: "again " * 3000,
    2**63 - 1: generate_text(9, 250_000),
}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return create_small_table(spark, rows, {"doc_id": "bigint", "text": "string"})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, list(rows), {"doc_id": "bigint", "label": "int"})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components using a simple union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
