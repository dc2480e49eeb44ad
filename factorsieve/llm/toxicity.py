"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Frequently targeted identity groups are often mentioned in toxic text, so a naive classifier learns that
mentioning them is toxic. Here each labelled sentence that mentions a group is paired with the same sentence
about another group, and training penalises the difference between their logits.

The model is a sparse logistic regression with non-negative word weights, so no word can offset a toxic
term. Only the log of the text length can lower the score, to the extent that the labels show that
long non-toxic texts contain high-weight words by chance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    log,
    size,
    xxhash64,
    zeroifnull,
)

from factorsieve.folders import staging_scope
from factorsieve.llm.arrays import to_list_array, flatten_list_array
from factorsieve.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from factorsieve.llm.frames import staged_step, utf8_bytes
from factorsieve.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from factorsieve.llm.text import iter_block_slices, blockwise_udf
from factorsieve.llm.word_features import count_features, compute_feature_values

_SPARSE_ROW_SCHEMA = "features array<int>, amounts array<float>"
_TRAINING_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. The model is small enough to serialise with every task."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float

    def score(
        self, documents: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the probability that the whole text is toxic) and ``predicted`` (1 if ``score >= threshold``).

        Only the text is used, so identical texts get the same score. Null or empty texts score like non-toxic text.
        """

        def predict_proba(texts: pa.Array) -> dict:
            row_ids, feature_ids, values = compute_feature_values(texts, self.features)
            word_logits = np.bincount(
                row_ids, self.weights[feature_ids] * values, len(texts)
            )
            return {
                "score": sigmoid(
                    self.intercept
                    + word_logits
                    + self.length_weight * _brevity_feature(texts)
                )
            }

        score = blockwise_udf(predict_proba, "score double")(utf8_bytes(text_col))[
            "score"
        ]
        return documents.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    l1_penalty: float = 1.0,
    max_examples: int = 50_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as 1 (toxic) or 0 (non-toxic).

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and at most as many distinct sentence
    pair differences. Spark selects the ``max_features`` most associated with toxicity and projects each example
    onto them; the weights are then fitted on that bounded matrix. ``pairing`` weights a pair's squared logit gap
    relative to one example's loss, and 0 disables the penalty. ``l1_penalty`` is the L1 regularisation strength.

    Labels that are null, or whose id is null or has no document, are ignored. Identical texts are deduplicated,
    and conflicting labels are averaged. A null text is treated as empty. With no examples, every score is 0.5.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"),
            (col(label_col).cast("int") > 0).cast("double").alias("label"),
        )
        .dropna()
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        col(id_col).alias("id"), utf8_bytes(text_col).alias("text")
    )
    with staging_scope():
        labelled = staged_step(
            texts.join(broadcast(sampled_labels), "id").withColumn(
                "fingerprint", xxhash64("text")
            )
        )
        deduplicated = labelled.groupBy("fingerprint").agg(
            F.min("id").alias("id"), avg("label").alias("label")
        )
        deduplicated = staged_step(
            deduplicated.orderBy("fingerprint").limit(max_examples)
        )
        examples = labelled.drop("label").join(
            broadcast(deduplicated), ["id", "fingerprint"]
        )

        top_features = _select_top_features(
            examples,
            *deduplicated.agg(F.sum("label"), count("*")).first(),
            max_features,
        )
        vocabulary = np.sort(top_features)
        featurise_udf = blockwise_udf(
            lambda block: _featurise_examples(block, vocabulary), _SPARSE_ROW_SCHEMA
        )
        featurised = examples.withColumn("row", featurise_udf("text")).select(
            "fingerprint", "label", "row.*"
        )
        featurised = featurised.distinct().toArrow().sort_by("fingerprint")
        diffs = (
            _compute_counterfactual_diffs(
                examples, IdentitySwapper(identity_terms), vocabulary
            )
            .limit(max_examples)
            .toArrow()
        )

    # Order columns by feature rank, so the solver attributes signal to the strongest features before weaker ones.
    column_indices = np.append(np.argsort(top_features), len(vocabulary))
    weights, intercept = fit_paired_logistic(
        _table_to_sparse_rows(featurised, column_indices, np.ones(featurised.num_rows)),
        featurised["label"].to_numpy(),
        _table_to_sparse_rows(
            diffs, column_indices, pairing * diffs["count"].to_numpy()
        ),
        len(column_indices),
        l1_penalty,
    )
    word_weights = weights[column_indices[:-1]]
    return ToxicityModel(
        vocabulary[word_weights > 0],
        word_weights[word_weights > 0],
        weights[-1],
        intercept,
    )


def _brevity_feature(texts: pa.Array) -> np.ndarray:
    return -np.log1p(pc.binary_length(texts).to_numpy() / 1000)


def _featurise_examples(texts: pa.Array, vocabulary: np.ndarray) -> dict:
    """Encode the texts as sparse vectors over ``vocabulary``, with brevity as an extra feature."""
    brevity = (
        np.arange(len(texts)),
        np.full(len(texts), len(vocabulary)),
        _brevity_feature(texts),
    )
    row_ids, feature_ids, values = map(
        np.append, compute_feature_values(texts, vocabulary), brevity
    )
    order = np.argsort(row_ids, kind="stable")
    return _to_sparse_columns(
        len(texts), row_ids[order], feature_ids[order], values[order]
    )


def _select_top_features(
    examples: DataFrame, n_toxic: float | None, n_examples: int, max_features: int
) -> np.ndarray:
    """Return the top features that are over-represented in toxic examples, by descending likelihood ratio."""

    def count_block_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"], _TRAINING_BLOCK_BYTES)
        ):
            features, row_ids, feature_ids, _ = count_features(block["text"])
            toxic_counts = np.bincount(
                feature_ids, block["label"].to_numpy()[row_ids], len(features)
            ).astype(float)
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts,
                    "total": np.bincount(feature_ids),
                }
            )

    if not 0 < (n_toxic or 0) < n_examples:
        return np.zeros(0, np.int64)
    counts = (
        examples.select("text", "label")
        .mapInArrow(count_block_features, "feature long, toxic double, total long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    rate = col("toxic") / col("total")
    base_rate = n_toxic / n_examples
    kl_divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    ranked = counts.filter((rate > base_rate) & (col("toxic") > 1)).orderBy(
        -col("total") * kl_divergence, "feature"
    )
    return ranked.limit(max_features).toArrow()["feature"].to_numpy()


def _compute_counterfactual_diffs(
    examples: DataFrame, swapper: IdentitySwapper, vocabulary: np.ndarray
) -> DataFrame:
    """Return the distinct feature differences between sentences and their counterfactuals, most frequent first."""

    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"], _TRAINING_BLOCK_BYTES)
        ):
            sentences = [
                sentence
                for text in block["text"].to_pylist()
                for pair in swapper.pairs(text)
                for sentence in pair
            ]
            row_ids, feature_ids, values = compute_feature_values(
                pa.array(sentences, pa.binary()), vocabulary
            )
            packed_keys, inverse = np.unique(
                row_ids >> 1 << 32 | feature_ids, return_inverse=True
            )
            diffs = np.bincount(inverse, np.where(row_ids & 1, -values, values))
            packed_keys = packed_keys[diffs != 0]
            diffs = diffs[diffs != 0]
            yield pa.record_batch(
                _to_sparse_columns(
                    len(sentences) // 2,
                    packed_keys >> 32,
                    packed_keys & 0xFFFFFFFF,
                    diffs,
                )
            )

    diffs = (
        examples.select("text")
        .mapInArrow(compute_diffs, _SPARSE_ROW_SCHEMA)
        .filter(size("features") > 0)
    )
    return (
        diffs.groupBy("features", "amounts")
        .count()
        .orderBy(desc("count"), "features", "amounts")
    )


def _to_sparse_columns(
    n_rows: int, row_ids: np.ndarray, feature_ids: np.ndarray, values: np.ndarray
) -> dict:
    return {
        "features": to_list_array(n_rows, row_ids, feature_ids.astype(np.int32)),
        "amounts": to_list_array(n_rows, row_ids, values.astype(np.float32)),
    }


def _table_to_sparse_rows(
    table: pa.Table, column_indices: np.ndarray, row_weights: np.ndarray
) -> SparseRows:
    row_ids, feature_ids = flatten_list_array(table["features"].combine_chunks())
    values = table["amounts"].combine_chunks().flatten()
    return SparseRows(
        row_ids, column_indices[feature_ids.to_numpy()], values.to_numpy(), row_weights
    )
