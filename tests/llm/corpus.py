"""Helpers for building small test corpora. All languages and texts, including junk and corrupt ones, are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

SYLLABLES = {
    "north": "sk ar ven hal ult or bj en fj ind gr om",
    "south": "la mi to ca re ña so pi do ú ta ne",
    "east": "да ли но ст ра ве ко ми жу ть по ен",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Two\x0bWORDS\x0c",
    "no\u00a0break\u2003here\x1c and\x85there",
    "ÀÉ İ ß 漢字 🙂 e\u0301 \x00",
    "1234 !!! ...",
    "a\n\na\n \n \na\r\na",
    "a b c d e " * 3,
    "x" * 30_000,
]


def generate_text(language: str, num_words: int, seed: object) -> str:
    """Generate reproducible text in a synthetic language."""
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + ["."]) for word in words)


def make_document_rows(
    texts: Iterable[str | None], first_id: int = 0, **columns
) -> list[dict]:
    """Build ``documents`` rows with sequential IDs."""
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def table(spark: SparkSession, rows: list[dict], name: str = "documents") -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name])).coalesce(2)


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write a corpus as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
