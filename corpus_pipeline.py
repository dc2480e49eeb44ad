"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input columns, regardless of their
names, and leaves the text unchanged. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, explode, lit

from factorsieve.llm.decontamination import find_contamination
from factorsieve.llm.frames import pack, read_table, materialise_with_cleanup, unpack
from factorsieve.llm.mixing import mix_sources, rounded_copy_count, word_count
from factorsieve.llm.near_duplicates import remove_near_duplicates
from factorsieve.llm.queries import MIX_CONFIG, NUM_SHARDS
from factorsieve.llm.sharding import assign_shards, random_sort_key, stored_size
from factorsieve.llm.toxicity import train_toxicity_model

# Stages pack each document into a struct so that operator output columns cannot overwrite input columns.
ID = "row.doc_id"
SOURCE = "row.source"
TEXT = "row.text"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the rows it predicts to be toxic.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If training yields
    no features, for example because there are no labels, all rows are kept.
    """
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    if len(model.features) == 0:
        return docs
    return unpack(model.score(pack(docs), text_col=TEXT).filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity >= 0.8 on five-word shingles).

    Rows with no words or no id are not clustered and are kept. Rows with the same id and text are deduplicated.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    contamination_df = find_contamination(
        pack(docs), read_table(spark, sf_dir, "benchmark"), text_col=TEXT
    )
    return unpack(contamination_df.filter("n_hit = 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the configured source weights, emitting each row zero, one or two times.

    A document on a block boundary of its source is rounded to whole copies. Documents with no words are
    never sampled, null is treated as a separate source, and duplicate rows are counted individually.
    """
    mixed_df = mix_sources(
        pack(docs), MIX_CONFIG, SOURCE, word_count(TEXT), identity=(ID, TEXT)
    )
    return unpack(
        mixed_df.select("row", explode(array_repeat(lit(0), rounded_copy_count())))
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards of roughly equal byte size, adding ``size``, ``shard`` and ``slot``.

    Existing columns with these names are overwritten. Every row gets a slot, including duplicates and rows with nulls.
    """
    return assign_shards(docs, NUM_SHARDS, random_sort_key(), stored_size())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs
