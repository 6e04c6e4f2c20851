"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "a b anchor at bucket budget clean_text component component_id copies count draw fingerprint held "
    "ids kept key_high label line line_no n_lines n_words node prefix rank removed row score segment size "
    "source_key spans start target taken threshold tokens toxic value words _salt"
).split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of random pseudo-words."""
    syllables = (
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ré",
        "sta",
        "tion",
        "ver",
        "wo",
        "zü",
        "qui",
    )
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def altered(rng: random.Random, text: str, num_changes: int = 1) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, special characters, and duplicate texts and rows."""
    rng = random.Random(1)
    duplicate_text = "\n".join(random_sentence(rng, 40) for _ in range(3))
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c ",
        "\n\n",
        "one",
        "Two words",
        "\x00 İstanbul K ǅ ß\u00a0x y\x85z\x1c 😀𠀀 ▁ <s> �",
        "same " * 3000,
        "x" * 200_000 + " " + random_sentence(rng, 60),
        "\n".join(random_sentence(rng, 50) for _ in range(600)),
        duplicate_text,
        duplicate_text,
    ]
    rows = [(n - 3, text, (None, "", "b", "É")[n % 4]) for n, text in enumerate(texts)]
    duplicate_row = (2**62, random_sentence(rng, 80), "b")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, random_sentence(rng, 70), "b"),
        (None, None, None),
    ]


def frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def read_documents(data_dir: str) -> list[tuple]:
    """Read the documents table in ``data_dir`` as tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
