"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba che di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zy st an er ing tion é ñ".split()
_VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)
_FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\u200b",
        "\u3000",
    ],
    *[
        "'",
        "'s",
        "'ll",
        "'re",
        "'S",
        "'d",
        "t",
        "ve",
        "the",
        "A",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "7",
        "٣",
        "½",
    ],
    *["!", ".", "<|endoftext|>", "<|", "endoftext|>"],
]

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "result",
    "key",
    "row",
    "place",
    "count",
    "value",
    "lines",
    "words",
    "rate",
    "origin",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nTwo  words\n",
    "ÀÉ İ ß \u00a0no\u2003break\x85here\x1c \x00 😀 漢字",
    "la " * 400,
    "x" * 70_000,
]


def words(seed: int, n_words: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with three capitalized sentences per line."""
    sampled_words = words(seed, n_words)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_token_boundary_texts(n_texts: int) -> list[str]:
    """Generate random strings that exercise pre-tokenization boundaries."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(12))) for _ in range(n_texts)
    ]


def make_edge_case_rows() -> list[Row]:
    """Build rows covering edge-case texts, a long text, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (9_100, generate_prose(9_100, 80))
    return [
        *enumerate(EDGE_CASE_TEXTS, 9_000),
        (9_050, generate_prose(9_050, 12_000)),
        duplicate_row,
        duplicate_row,
        (9_101, generate_prose(9_101, 70)),
        (9_101, generate_prose(9_102, 70)),
        (-5, generate_prose(9_103, 60)),
        (None, generate_prose(9_104, 60)),
        (None, duplicate_row[1]),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions.

    The ``serial`` column records the input order for ``collect_in_input_order``.
    """
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "serial": pa.array(range(len(rows)), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def write_corpus(output_dir: Path, rows: list[Row], benchmark_items: list[Row]) -> str:
    """Write the ``documents`` and ``benchmark`` tables as Parquet.

    ``documents`` includes some null sources and languages, plus extra columns with conflicting names.
    """

    def build_table(
        id_column: str, records: list[Row], **extra_columns: list
    ) -> pa.Table:
        string_columns = {"text": [text for _, text in records], **extra_columns}
        ids = {id_column: pa.array([record_id for record_id, _ in records], pa.int64())}
        return pa.table(
            ids
            | {
                name: pa.array(values, pa.string())
                for name, values in string_columns.items()
            }
        )

    extras = {"lang": ["en", "en", None], "source": ["web", None]} | dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, ["mine"]
    )
    extras = {
        name: (values * len(rows))[: len(rows)] for name, values in extras.items()
    }
    pq.write_table(
        build_table("doc_id", rows, **extras), output_dir / "documents.parquet"
    )
    pq.write_table(
        build_table("item_id", benchmark_items), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def collect_in_input_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, in the row order passed to ``create_documents_df``."""
    return [
        tuple(row)[1:]
        for row in sorted(
            df.select("serial", *columns).collect(), key=lambda row: row[0]
        )
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def place(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id
