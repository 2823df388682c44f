"""Helpers for building small synthetic corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
SYLLABLES = {
    "en": "th er ing ou st wh ea ly and ble".split(),
    "de": "sch ung keit ei ü pf tz ach ver ß".split(),
    "ru": "на ст ов пр ко ли же ду ще ры".split(),
}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document original rows row key part size shard slot spans kept words n_words score class"
    " group limits repeat lookup_document a.b"
).split()


def generate_text(n_words: int, seed: object, lang: str = "en") -> str:
    """Generate a text of ``n_words`` random words, nearly all distinct."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally with lang and source."""
    records = [dict(zip(DOCUMENTS.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value ``mine``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, tied ids and duplicates."""
    passage = generate_text(60, "passage")
    return [
        (1, generate_text(40, 1) + " " + passage, "en", "a"),
        (2, None, "en", "a"),
        (3, "", None, None),
        (4, " \t\n", "en", None),
        (5, "one", "en", "a"),
        (6, generate_text(50, 6, "de"), "de", "b"),
        (6, generate_text(50, 6, "de"), "de", "b"),
        (7, generate_text(30, "first of a tie"), "en", "a"),
        (7, generate_text(30, "second of a tie", "ru"), "ru", "a"),
        (8, generate_text(30_000, 8) + "\n" + passage, "en", "a"),
        (9, "x" * 70_000, None, "b"),
        (10, "漢字 😀 \x00 é́ " + passage.upper(), "en", "a"),
        (-(2**63), generate_text(25, "lowest id"), "en", "a"),
        (2**63 - 1, generate_text(25, "lowest id"), "en", "a"),
        (None, passage + " " + generate_text(20, "no id"), "en", "a"),
        (None, None, None, None),
    ]
