"""Small edge-case corpora. All texts, labels and benchmark items in them are synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.blocks import Layout
from tests.support import create_df, run_sql, scale_dir

# Force multiple blocks, shards and passes to simulate a large corpus.
SMALL_LAYOUT = Layout(block_words=700, shard_words=60_000, passes=2)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "  leading and trailing blanks   ",
    "line\n\nline\nline \n \n \nline\r\nline\r\n",
    "it's 1234 o'clock,\t isn't it?  'll e.g. a.b,c",
    "naïve e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x ΟΔΟΣ. İ ẞ 中文 \N{COMPASS} \N{COMPASS}",
    "no\N{NO-BREAK SPACE}  break\N{IDEOGRAPHIC SPACE} \n wide\x85\n\nnext\N{LINE SEPARATOR}  x\x1c  y\x1f",
    "<|endoftext|> a<|endoftext|>.b  <|startoftext|> <s> </s><unk> <0x0A>",
    "▁ a▁b ▁▁ c" + " " * 37 + "d▁",
    "nul\0 \0nul nul",
    "# * $ % & | < > ### a|b",
    "x" * 9 + " " + "x" * 48 + " " + "x" * 49 + " " + "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"document text_hash spans cut fingerprint component_id node copy score label id seed count block".split(),
    *"language n_words n_removed paragraph words family sequence_id offset start ids _salt".split(),
    "odd.name `x`",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 2000
) -> list[str]:
    """Generate random words from a skewed distribution: a few are frequent and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def build_edge_case_rows(
    long_words: int = 300_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a text longer than a batch, duplicates, and shared, null and extreme ids."""
    rng = random.Random(0)
    duplicate_text = " ".join(generate_words(rng, 70))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, " ".join(generate_words(rng, long_words))),
        *[(2001, duplicate_text)] * 2,
        (2001, "another text under the same id"),
        (None, duplicate_text),
        (2**63 - 1, duplicate_text),
        (-(2**63), "lowest id"),
    ]


def drop_null_ids(rows: Iterable[Sequence]) -> list[Sequence]:
    return [row for row in rows if row[0] is not None]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes every column in CONFLICTING_COLUMN_NAMES."""
    df = create_df(
        spark, f"doc_id bigint, text string{extra_schema}", rows
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def load_document_rows(scale: str = "sf0.001") -> list[tuple[int, str]]:
    return [
        tuple(row.values())
        for row in run_sql(
            scale_dir(scale), "SELECT doc_id, text FROM documents"
        ).to_pylist()
    ]
