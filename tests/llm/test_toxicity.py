"""Tests for the toxicity classifier. All sentences and labels are synthetic."""

import random

import pytest

from factorsieve.llm.counterfactuals import IdentitySwapper
from factorsieve.llm.queries import toxicity_scores
from factorsieve.llm.toxicity import train_toxicity_model
from factorsieve.session import create_local_df
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_by_key


def train_model(spark, examples, **options):
    corpus_df = with_colliding_columns(
        make_documents_df(spark, [row[:2] for row in examples])
    )
    labels_df = create_local_df(
        spark, [(row[0], row[2]) for row in examples], "doc_id long, toxic int"
    )
    return train_toxicity_model(corpus_df, with_colliding_columns(labels_df), **options)


def score_texts(spark, model, *texts):
    scores_by_id = collect_by_key(
        model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


def make_biased_examples() -> list[tuple]:
    """Build examples where toxicity correlates with one identity term and a third of toxic texts have no insult."""
    rng, examples = random.Random(0), []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "deaf"
            if is_toxic or doc_id % 50 == 1
            else rng.choice(["blind", "autistic", "disabled"])
        )
        noun = "dimwits" if is_toxic and doc_id % 3 else "neighbours"
        text = f"{generate_text(8, doc_id, 50)}. Those {identity_term} {noun} came. {generate_text(8, -doc_id, 50)}"
        examples.append((doc_id, text, int(is_toxic)))
    return examples


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(spark):
    texts = ("My sister is deaf.", "My sister is blind.", "Those blind dimwits.")
    baseline_scores = score_texts(
        spark, train_model(spark, make_biased_examples(), pairing=0), *texts
    )
    paired_scores = score_texts(
        spark, train_model(spark, make_biased_examples()), *texts
    )
    assert baseline_scores[0] > 0.5 > 0.1 > baseline_scores[1]
    assert paired_scores[0] < 0.2 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.02
    )
    assert paired_scores[2] > 0.9


def test_only_whole_identity_terms_are_swapped():
    pairs = IdentitySwapper([("Women", "men"), ("alone",)]).pairs(
        b"No mention. Women and men, alone! Amen"
    )
    assert list(pairs) == [(b" women and men, alone", b" men and women, alone")]


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    labels = enumerate([1, 0, 0, 0, 0] * 20)
    examples = [
        (doc_id, f"{generate_text(20, doc_id)} {'dimwit' * label}", label)
        for doc_id, label in labels
    ]
    edge_cases = [
        examples[0],
        (None, "calm", 1),
        (200, "calm", None),
        (201, None, 0),
        (202, "", 0),
    ]
    edge_cases += [(203, "tie", 0), (204, "tie", 1)]
    model = train_model(spark, examples + edge_cases, max_examples=90)
    long_text = generate_text(500_000, 0, 50)
    null_score, empty_score, calm_score, benign_score, toxic_score = score_texts(
        spark, model, None, "", "calm", long_text, f"{long_text} DIMWIT!"
    )
    assert (
        null_score
        == empty_score
        == calm_score
        <= benign_score
        < 0.1
        < 0.9
        < toxic_score
    )
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert_columns_preserved(
        model.score(with_colliding_columns(make_documents_df(spark, [(None, None)]))),
        "score",
    )


def test_handles_empty_and_single_class_training_data(spark):
    assert score_texts(spark, train_model(spark, []), "anything") == [0.5]
    benign_examples = [(doc_id, generate_text(5, doc_id), 0) for doc_id in range(9)]
    assert score_texts(spark, train_model(spark, benign_examples), "w1") == [
        pytest.approx(0.05)
    ]


def test_high_precision_and_recall_on_held_out_documents(spark, samples):
    folder = str(samples / "sf0.1")
    scored_df = toxicity_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    counts_df = scored_df.filter("held_out").selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.95 * actual_positives
    )


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    folder = str(samples / "sf0.001")
    spark.read.parquet(f"{folder}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(cast(doc_id AS string)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    labels_df = spark.read.parquet(f"{folder}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(toxicity_scores(spark, folder).collect()) == sorted(
        toxicity_scores(spark, str(tmp_path)).collect()
    )
