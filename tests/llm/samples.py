"""Synthetic test data, including edge cases, and helpers for collecting results."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "an er in on th st ed ble ing ou ha nd ti ly or es é ü".split()
_FUNCTION_WORDS = "the of and to a in is it".split()


def prose(seed, length=120):
    """Generate ``length`` synthetic words, grouped into sentences."""
    rng, words = Random(seed), []
    for position in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        words.append(
            word.title()
            if position % 11 == 0
            else f"{word}." if position % 11 == 10 else word
        )
    return " ".join(words)


def with_words_changed(text, count, seed):
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), count):
        words[position] = f"changed{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one\ttwo\n",
    "it's we'll 'RE 12'd  3.14, x_y!!! <|endoftext|> #*$%&|<>",
    "a b   c   d　　e \x85 f\x1c \x1fg\x00   à À é",
    "日本語のテキスト 😀😀 привет мир é ǅ ½",
    "line\n\nline\n \n \nline\r\nline",
    "a b c a b c a b c d a a a a",
    "x" * 100_000,
    " " * 3000 + "=" * 301 + "\n" * 700 + "end  ",
    prose("very long", 60_000),
]


def make_documents(spark, texts, source="a"):
    return spark.createDataFrame(
        [(doc_id, text, source) for doc_id, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df, *names):
    """Add columns that collide with internal column names, plus one with a dotted name. Each holds its own name."""
    internal_names = [
        "_key",
        "_row_hash",
        "_salt",
        "_segment",
        "_row",
        "count",
        "rows",
        "words",
        "row",
        "a.b",
    ]
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*internal_names, *names)]
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}
