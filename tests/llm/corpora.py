"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factorsieve.session import create_local_df

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMNS = (
    "row id fingerprint key size source spans items cut new host path rule verdict score shard slot range offset "
    "order slice seats root node band digest kept noisy target taken n_words n_chars count label rank"
).split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*COLLIDING_COLUMNS, "a.b")
            if name not in df.columns
        }
    )


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that all columns from ``with_colliding_columns`` exist and exactly ``replaced_columns`` differ."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    first_row = result_df.first()
    assert {
        name for name in (*COLLIDING_COLUMNS, "a.b") if first_row[name] != "mine"
    } == set(replaced_columns)


def make_repetitive_corpus() -> list[tuple]:
    """Build rows with shared passages, duplicates, periodic text, mixed whitespace, multibyte text and edge cases."""
    rng = random.Random(1)
    passages = [
        generate_text(length, seed)
        for seed, length in enumerate((9, 19, 20, 21, 60, 150))
    ]
    texts = [
        " ".join(
            rng.choice([generate_text(rng.randrange(40), rng.random()), *passages])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        texts[3],
        texts[3],
        replace_random_words(texts[5], 2, 0),
        texts[7].replace(" ", " \t\n"),
        texts[9].upper(),
    ]
    texts += [
        "la " * 200,
        "la " * 30,
        "a" * 300,
        "a" * 49,
        "ab" * 100,
        "é😀ü " * 40,
        "ö😀ü " + "é😀ü " * 25,
    ]
    texts += [generate_text(300, seed, vocabulary=2) for seed in range(6)]
    texts += ["\0" * 70, "\0" * 55, None, None, "", " \n ", "one", "one"]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[0],
        rows[0],
        rows[3],
        (1 << 62, passages[4]),
        (None, f"{passages[5]} {generate_text(30, 99)}"),
    ]
