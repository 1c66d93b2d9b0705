"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñá öß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\x00b",
    "   ",
    "İ ΟΔΟΣ 𝒜 🙂🙂 é",
    "12 34 !?",
]
# Synthetic text fragments whose boundaries are prone to tokenization errors.
TEXT_FRAGMENTS = [
    *"a Z é 7 ½ . , ! ? ' 's 'll the aaaa <|endoftext|> <|end <s> <0x41> 🙂 漢 \ufffd \u0301 \x00".split(
        " "
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
        "\u180e",
    ),
]


class TextGenerator:
    """Generate text from random pseudo-words, so texts share a passage only when a test sets that up."""

    def __init__(self, seed: int = 0, syllables: Sequence[str] = SYLLABLES):
        self.random = random.Random(seed)
        self._syllables = syllables

    def word(self) -> str:
        return "".join(
            self.random.choices(self._syllables, k=self.random.randint(1, 4))
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words))

    def change_words(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + 1] = self.random.choice(
                [[], [self.word()], [self.word(), words[pos]]]
            )
        return " ".join(words)

    def change_characters(self, text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos = self.random.randrange(len(text))
            text = (
                text[:pos]
                + self.random.choice(["", "x", "x" + text[pos]])
                + text[pos + 1 :]
            )
        return text


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(source: Sequence, target: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``source`` to ``target``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_item != target_item),
                )
            )
    return min(row) if anywhere else row[-1]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)


def load_sample_texts(folder: str | Path) -> list[str]:
    """Return the sample document texts ordered by ``doc_id``, which is sequential from 0."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = df.toArrow().to_pylist()
    assert len({record[key] for record in records}) == len(records)
    return {record[key]: record for record in records}
