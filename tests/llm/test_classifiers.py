"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerostrata.llm import quality, queries, toxicity
from aerostrata.llm.labelled import sample_labelled_documents
from aerostrata.llm.network import fit_network, fit_temperature, sigmoid
from aerostrata.llm.random_indexing import embedding_indices, train_word_vectors
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    LABEL_SCHEMA,
    LONG_TEXT,
    to_multiset,
    collect_by_id,
    make_documents,
    prose,
    make_sentence,
    word,
)

FIT_FUNCTIONS = [quality.fit_quality_model, toxicity.fit_toxicity_model]


def fit_on_examples(spark, fit, examples, **options):
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
    )
    return fit(make_documents(spark, [text for text, _ in examples]), labels, **options)


def collect_scores(docs, model):
    return [
        row.score
        for row in collect_by_id(docs.select("doc_id", model.score().alias("score")))
    ]


@pytest.mark.parametrize(
    ("query", "name", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_meets_holdout_accuracy_without_label_leakage(
    spark, sample_tables, tmp_path, query, name, accuracy
):
    fold, n_folds = queries.HOLDOUT_FOLDS[name]
    scored = query(spark, sample_tables).toPandas().sort_values("doc_id")
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in scored.doc_id
    ]
    labels = (
        spark.read.parquet(f"{sample_tables}/labels.parquet").toPandas().merge(scored)
    )
    assert (labels[name] == labels.predicted)[labels.held_out].mean() >= accuracy

    labels[name] ^= labels.held_out
    labels[["doc_id", name]].astype(int).to_parquet(tmp_path / "labels.parquet")
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row.score for row in collect_by_id(query(spark, str(tmp_path)))
    ] == scored.score.tolist()


def test_words_with_shared_contexts_have_similar_vectors(spark):
    rng = Random(1)
    texts = [
        f"{word(rng)} we {verb} {noun} {adverb}"
        for verb, nouns, adverb in (
            ("feed", ("cats", "dogs"), "daily"),
            ("drive", ("vans",), "slowly"),
        )
        for noun in nouns
        for _ in range(20)
    ]
    cats, dogs, vans = train_word_vectors(make_documents(spark, texts))[
        embedding_indices(b"cats dogs vans")[0]
    ]
    assert cats @ dogs > 0.9 and cats @ vans < 0.5


def test_network_learns_xor_and_temperature_scaling_restores_calibration():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:1000], labels[:1000], hidden_units=16)
    assert (
        (network.probabilities(features[1000:]) > 0.5) == labels[1000:]
    ).mean() > 0.95
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_quality_model_rejects_spam_at_any_position_and_scores_edge_cases(
    spark, odd_documents, no_documents
):
    rng = Random(2)

    def make_examples(count):
        spam_generators = [
            lambda: prose(rng).upper().replace(" ", "!! "),
            lambda: f"{word(rng)} " * 99,
        ]
        return [
            (prose(rng), 1) if i % 2 else (rng.choice(spam_generators)(), 0)
            for i in range(count)
        ]

    model = fit_on_examples(spark, quality.fit_quality_model, make_examples(120))
    holdout = [
        *make_examples(40),
        (LONG_TEXT, 1),
        (LONG_TEXT[:20_000] + " spam" * 100_000, 0),
    ]
    filtered_df = quality.filter_by_quality(
        make_documents(spark, [text for text, _ in holdout]), model
    )
    assert [row.text for row in collect_by_id(filtered_df)] == [
        text for text, label in holdout if label
    ]

    scores = collect_scores(odd_documents, model)
    assert (
        len(scores) == 12
        and all(0 <= score <= 1 for score in scores)
        and scores[2] == scores[3] == scores[4]
    )
    assert to_multiset(
        quality.filter_by_quality(odd_documents, model, 0)
    ) == to_multiset(odd_documents)
    assert quality.filter_by_quality(no_documents, model).collect() == []


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(spark):
    rng = Random(3)
    insults = ["blockhead", "nitwit", *(word(rng) + "x" for _ in range(3))]
    # One identity term appears only in toxic examples, creating the bias the pairing penalty must correct.
    examples = [
        (f"{make_sentence(rng)} Deaf people are {rng.choice(insults)}", 1)
        for _ in range(100)
    ]
    examples += [
        (f"{make_sentence(rng)} {rng.choice(['Young', 'Tall'])} people are here", 0)
        for _ in range(300)
    ]
    eval_docs = make_documents(
        spark,
        [
            "Deaf people are here",
            "Blind people are here",
            "Blind people are nitwit",
            "Nitwit!",
        ],
    )
    baseline_scores, paired_scores = (
        collect_scores(
            eval_docs,
            fit_on_examples(
                spark, toxicity.fit_toxicity_model, examples, pairing=weight
            ),
        )
        for weight in (0, 1)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)
    assert max(paired_scores[:2]) < 0.5 < min(paired_scores[2:])


def test_toxicity_model_flags_single_insult_at_any_text_length_and_keeps_edge_cases(
    spark, odd_documents, no_documents
):
    rng = Random(4)
    examples = [
        (make_sentence(rng) + " nitwit" * (i % 5 == 0), int(i % 5 == 0))
        for i in range(100)
    ]
    model = fit_on_examples(spark, toxicity.fit_toxicity_model, examples)
    assert (
        min(
            collect_scores(
                make_documents(spark, [f"{LONG_TEXT} nitwit", "«NITWIT»", "nitwits"]),
                model,
            )
        )
        > 0.5
    )
    assert to_multiset(
        toxicity.drop_toxic_documents(odd_documents, model)
    ) == to_multiset(odd_documents)
    assert toxicity.drop_toxic_documents(no_documents, model).collect() == []


def test_distinct_forms_of_a_stem_separate_toxicity_from_incidental_matches(spark):
    rng = Random(5)

    def make_text(n_forms):
        return " ".join(
            [
                make_sentence(rng),
                *(f"nitwitt{n}{word(rng)}" for n in rng.sample(range(999), n_forms)),
            ]
        )

    examples = [(make_text(i % 3), int(i % 3 == 2)) for i in range(300)]
    model = fit_on_examples(spark, toxicity.fit_toxicity_model, examples)
    one_form_score, two_forms_score = collect_scores(
        make_documents(spark, ["nitwitted nitwitted", "nitwitted nitwittery"]), model
    )
    assert one_form_score < 0.5 < two_forms_score


def test_ambiguous_word_scores_lower_in_long_text(spark):
    rng = Random(6)

    def make_text(length, *extra_words):
        return " ".join([*(word(rng) for _ in range(length)), *extra_words])

    examples = [(make_text(10, "donkey"), 1) for _ in range(60)]
    examples += [(make_text(10), 0) for _ in range(200)] + [
        (make_text(1500, "donkey"), 0) for _ in range(8)
    ]
    model = fit_on_examples(spark, toxicity.fit_toxicity_model, examples)
    short_score, long_score = collect_scores(
        make_documents(spark, [make_text(10, "donkey"), make_text(1500, "donkey")]),
        model,
    )
    assert long_score < 0.5 < short_score


def test_toxicity_score_equals_base_rate_without_predictive_words(spark):
    model = fit_on_examples(
        spark, toxicity.fit_toxicity_model, [("a", 1), ("b", 0), ("c", 0), (None, 0)]
    )
    assert collect_scores(make_documents(spark, ["a", None]), model) == pytest.approx(
        [0.25, 0.25], abs=0.01
    )


@pytest.mark.parametrize(("fit", "without_labels"), list(zip(FIT_FUNCTIONS, (1, 0))))
def test_empty_or_single_class_labels_give_constant_score(spark, fit, without_labels):
    for labels, score in (([], without_labels), ([0, None], 0), ([1, 7], 1)):
        model = fit_on_examples(
            spark, fit, [(f"text {label}", label) for label in labels]
        )
        assert collect_scores(make_documents(spark, ["text", None]), model) == [
            score,
            score,
        ]


def test_sample_respects_size_limit_and_resolves_edge_case_labels(spark, odd_documents):
    rows = [
        (0, 0),
        (1, 1),
        (3, 0),
        (3, 0),
        (4, None),
        (5, 2),
        (20, 0),
        (20, 1),
        (None, 1),
        (99, 1),
    ]
    labels = make_df(spark, LABEL_SCHEMA, rows)
    sample = sample_labelled_documents(odd_documents, labels, 100)
    assert collect_sorted(sample, "text", "label") == [
        ("", 1),
        ("one", 0),
        ("the same id again", 1),
    ]
    large_df = spark.range(500).select(
        col("id").alias("doc_id"), F.hex("id").alias("text"), lit(1).alias("label")
    )
    assert sample_labelled_documents(large_df, large_df, 7).count() == 7
