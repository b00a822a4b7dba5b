"""Small test corpora with edge-case rows. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.shop import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "two\twords ",
    "twowords",
    "It's 2024: they'RE 100% SURE, aren't we?!",
    "ÉCOLE e\u0301cole Straße İstanbul ΟΔΟΣ ǅ ﬁ ½ ² µ ª ÿ\u00ad",
    "no\u00a0break\u0085next\u2028line\u3000wide\u200bzero \x1cunit\x1f \x00nul\x7f",
    "日本語のテキスト 한국어 \U0001f600\U0001f468\u200d\U0001f469 ٣٤ \u0301",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w>",
    "ab" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size shard slot score ids start length offset kept row place fingerprint node part"


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that conflict with output names."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS.split(), "a.b"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("x")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, a very long text, a duplicate and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 150_000)], start=-2)
    )
    return [*rows, rows[4], (None, "without an id")]


def generate_text(rng: Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "ven", "or", "Di", "pé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def query(sql: str, data_dir: str, **parameters) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in ("documents", "labels", "embeddings", "conversations"):
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection.execute(sql, parameters).fetchall()
