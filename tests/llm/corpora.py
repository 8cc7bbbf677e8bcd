"""Small test corpora. All text, including credentials, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "score label features count counts value statistic limits kept passages fold rank tie removed "
    "n_words blob secrets key seed shard slot size piece text_key fingerprint first root overlap "
    "digest original payload a.b `c"
).split()

INSULTS = ("blorptag", "snurfle", "grünkschaft", "zwibbler")

_SYLLABLES = "ka lo mi ne su ta ri vo é ün ch ba de fi".split()
_STOP_WORDS = "the of and to a in is it".split()


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate multiline text made of sentences of synthetic words."""
    rng, parts = random.Random(seed), []
    for n in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.35 else word
        starts_sentence = not n or parts[-1][-2:] in (". ", ".\n")
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).strip()


def generate_junk_text(seed: int, n_words: int = 80) -> str:
    """Generate a navigation menu, all-caps text, symbol noise or one repeated word, by seed."""
    words = generate_prose(seed, n_words).split()
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(words[:1] * n_words),
    ][seed % 4]


def insert_insults(text: str, seed: int, count: int = 4) -> str:
    """Insert synthetic insults at random positions in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def with_conflicting_columns(df: DataFrame, *excluded: str) -> DataFrame:
    """Add a map column (not sortable or groupable) for each conflicting name not in `excluded`."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in excluded]
    return df.withColumns({name: F.create_map(F.lit(name), F.lit(1)) for name in names})


def write_corpus(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write each corpus table to `folder` as Parquet. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def generate_edge_case_corpus() -> dict[str, list[tuple]]:
    """Generate tables with many nulls, duplicates, ties, special characters and extreme lengths."""
    shared_passage = generate_prose(900, 45)
    benchmark_text = generate_prose(901, 30)
    repetitive_words = random.Random(1).choices(["a", "b", "A"], [6, 1, 1], k=400)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "Two  words",
        "x\x00y z\x85w\x1cv u ▁ 😀 İ ÄÖ é",
        "line\nline\n \n \nline\r\nline\n\n",
        " ".join(repetitive_words),
        " ".join(repetitive_words[100:]),
        "ab" * 3000,
        f"{generate_prose(902)} {shared_passage}\n{generate_prose(903)}",
        f"\n{shared_passage.replace(' ', '\t ')} {generate_prose(904)} {shared_passage} ",
        " ".join(shared_passage.split()[:19]),
        f"{generate_prose(905)} {benchmark_text.upper().replace(' ', ' - ')} {generate_prose(906)}",
        benchmark_text,
        "what is… TWO plus two? tiny item",
        "😀 Token = 'abc123' token=token = abcdefg API_KEY:\"0123456789abcdef01234567\"",
        "paſſword=1234567",
        f"AKIA{'X' * 15} AKIAAKIA{'7' * 16}é{'f' * 23} {'e' * 30}secret:AKIA{'Q' * 16}",
        " ".join(generate_prose(n % 700, 400) for n in range(1000, 1720))
        + f" {benchmark_text} passwd=made-up-1",
        *[generate_prose(n) for n in range(20)],
        *[generate_prose(950, 600).replace(" the ", " that ", n) for n in range(5)],
    ]
    docs = [
        (
            100 - n,
            text,
            [None, "en", "fr"][n % 3],
            [None, "web"][n % 2],
            text and len(text) or 0,
        )
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[10],
        docs[10],
        docs[0],
        (-5, generate_prose(3)),
        (1 << 62, generate_prose(4)),
        (None, generate_prose(5)),
    ]
    large_payload = "é" * 500
    warc_like_payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 40
    return {
        "documents": docs,
        "labels": [
            (100, 0, None),
            (99, 0, 0),
            (90, 1, 1),
            (90, 1, 1),
            (None, 1, 1),
            (70, 1, 0),
        ]
        + [(71, 1, 0), (71, 0, 1), (12345, 0, 0), (72, None, 7)],
        "benchmark": [
            (9, benchmark_text),
            (10, benchmark_text),
            (10, benchmark_text),
            (None, generate_prose(1, 12)),
            (3, None),
            (4, "?!"),
        ]
        + [
            (5, "Two plus two"),
            (6, "plus"),
            (7, " ".join(repetitive_words[:40])),
            (8, "tiny item too"),
        ],
        "pages": [
            (1, "http://a.example/x?y#z", large_payload),
            (7, None, large_payload),
            (3, "né\r\nX: y", large_payload),
        ]
        + [
            (None, "", large_payload),
            (4, "u", large_payload[1:] + "e"),
            (5, "u", large_payload[1:] + "e"),
            (6, "u", None),
        ]
        + [
            (8, "u", ""),
            (9, "u", warc_like_payload),
            (9, "u", warc_like_payload),
            (2, "u", warc_like_payload),
        ]
        + [(10, "u", "w" * 5_000_000)],
    }
