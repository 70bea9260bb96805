import math
import pickle
import random

import numpy as np
import pytest
from pyspark import RDD, SparkContext

from quarterbell.llm import language_model, queries
from quarterbell.llm.language_model import fit_language_model, score_texts
from quarterbell.llm.maxent import N_TABLES, MaxEnt
from quarterbell.llm.queries_sql import UNIGRAM_SCORES_SQL
from quarterbell.llm.words import Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    run_document_sql,
    make_document_table,
    documents,
    prose,
)
from tests.support import assert_same_rows

SMALL_MODEL_CONFIG = {"width": 8, "table_rows": 1024, "mixing_steps": 2}


def test_counts_and_base_scores_match_sql(spark, tmp_path):
    table = make_document_table(
        [*EDGE_CASE_TEXTS, *map(prose, range(40)), *EDGE_CASE_TEXTS]
    )
    spark.createDataFrame(table).write.parquet(f"{tmp_path}/documents.parquet")
    scores = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:-1] for row in scores], run_document_sql(table, UNIGRAM_SCORES_SQL)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in scores) / sum(
        row.n_tokens for row in scores
    )
    assert gain > 0.2


def test_joined_and_broadcast_counts_produce_same_scores(spark):
    model = fit_language_model(
        documents(spark, list(map(prose, range(30)))), **SMALL_MODEL_CONFIG
    )
    docs_df = documents(spark, [*map(prose, range(25, 40)), None, "never seen"])
    expected = score_texts(docs_df, model).collect()
    assert_same_rows(score_texts(docs_df, model, broadcast_words=3).collect(), expected)


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    mass = rng.integers(1, 50, 16).astype(float)
    model = MaxEnt(mass, rng.normal(size=(N_TABLES * 32, 4)).astype(np.float32))
    slots = np.array([[3, 9, 14, last] for last in range(16)]).ravel()
    rates = model.log10_rates(Words(None, slots, np.arange(0, 65, 4)), slots)
    assert (10 ** rates[3::4] * mass).sum() == pytest.approx(1, abs=1e-5)


def test_slot_mass_equals_sum_of_smoothed_word_counts(spark):
    model = fit_language_model(
        documents(spark, [*map(prose, range(30)), "日本語のテキスト é"]),
        **SMALL_MODEL_CONFIG,
    )
    counts = model.counts.toArrow()
    words = Words(counts["token"].combine_chunks(), np.arange(len(counts)), None)
    mass = np.bincount(model.slots.of(words), counts["count"].to_numpy() + 1, 64)
    mass[model.slots.numbers[len(model.slots.words) :]] += 1
    assert mass.tolist() == model.slots.mass.tolist()


def test_learns_skip_gram_features_with_parameter_mixing(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 1000)
    rng = random.Random(2)

    def make_text(shift):
        pair_ids = (rng.randrange(8) for _ in range(100))
        return " ".join(
            f"open{n} gap{rng.randrange(20)} close{(n + shift) % 8}" for n in pair_ids
        )

    model = fit_language_model(
        documents(spark, [make_text(0) for _ in range(200)]), **SMALL_MODEL_CONFIG
    )
    matched, mismatched = collect_sorted(
        score_texts(documents(spark, [make_text(0), make_text(1)]), model)
    )
    assert matched.score > mismatched.score + 100
    assert matched.score > -100 * math.log10(8 * 20) * 1.2


@pytest.mark.parametrize("first, second", [("{}ing", "top{}"), ("top{}", "{}ing")])
def test_distinguishes_words_sharing_a_slot_as_context_and_target(spark, first, second):
    def make_text(shift):
        return " ".join(
            f"{first.format(n)} {second.format((n + shift) % 20)} a b c" for n in ids
        )

    ids = range(20)
    frequent_words = [f"top{n}" for n in range(60)] * 110
    model = fit_language_model(
        documents(spark, [*frequent_words, *[make_text(0)] * 100]), **SMALL_MODEL_CONFIG
    )
    assert not any(word.endswith("ing") for word in model.slots.words.to_pylist())
    matched, mismatched = collect_sorted(
        score_texts(documents(spark, [make_text(0), make_text(7)]), model)
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 10


def test_each_training_word_has_a_leaf_and_leaf_probabilities_sum_to_one(spark):
    model = fit_language_model(
        documents(spark, list(map(prose, range(200)))), **SMALL_MODEL_CONFIG
    )
    counts = model.counts.toArrow()
    tree = model.leaves
    words = Words(counts["token"].combine_chunks(), np.arange(len(counts)), None)
    vocab_leaves = tree.of(words, model.slots)
    assert tree.mass[vocab_leaves].tolist() == (counts["count"].to_numpy() + 1).tolist()
    leaves = np.append(
        vocab_leaves, tree.others[model.slots.numbers[len(model.slots.words) :]]
    )
    assert len(set(leaves)) == len(leaves) > 8**3
    sequences = np.array([[*vocab_leaves[:3], last] for last in leaves]).ravel()
    tokens = Words(None, sequences, np.arange(0, len(sequences) + 1, 4))
    rates = MaxEnt(tree.mass, model.weights, tree.parents).log10_rates(
        tokens, sequences
    )
    assert (10 ** rates[3::4] * tree.mass[leaves]).sum() == pytest.approx(1, abs=1e-5)


def test_does_not_collect_or_broadcast_vocabulary_or_weights(spark, monkeypatch):
    n_words, payload_sizes = 120_000, []
    texts = [
        " ".join(f"w{n}" for n in range(start, n_words, 100)) for start in range(100)
    ]
    docs_df = documents(spark, texts)

    def track_payload_size(cls, method_name, get_payload):
        original = getattr(cls, method_name)

        def wrapper(*args):
            result = original(*args)
            payload_sizes.append(len(pickle.dumps(get_payload(result))))
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    for cls, method_name in (
        (type(docs_df), "toArrow"),
        (type(docs_df), "collect"),
        (RDD, "collect"),
    ):
        track_payload_size(cls, method_name, lambda rows: rows)
    track_payload_size(SparkContext, "broadcast", lambda broadcast: broadcast.value)
    model = fit_language_model(
        docs_df, table_rows=1024, mixing_steps=1, broadcast_words=100
    )
    scores = score_texts(docs_df, model, broadcast_words=100).collect()
    assert sum(row.n_known for row in scores) == n_words + len(texts)
    assert max(payload_sizes) < 12 * n_words


def test_joined_and_broadcast_leaves_train_same_model(spark, as_on_a_cluster):
    docs_df = documents(spark, [*map(prose, range(200)), *EDGE_CASE_TEXTS])
    broadcast_model, join_model = (
        fit_language_model(docs_df, **SMALL_MODEL_CONFIG, broadcast_words=n)
        for n in (1 << 18, 3)
    )
    assert (
        len(join_model.leaves.words) <= 3
        and len(broadcast_model.leaves.words) == broadcast_model.n_distinct
    )
    assert join_model.weights.any() and np.array_equal(
        join_model.weights, broadcast_model.weights
    )
    counts = join_model.counts.toArrow()
    leaves = counts["leaf"].to_numpy()
    assert len(set(leaves) - set(join_model.leaves.parents)) == join_model.n_distinct
    assert (
        join_model.leaves.mass[leaves].tolist()
        == (counts["count"].to_numpy() + 1).tolist()
    )


def test_weight_tables_grow_with_corpus_size(spark):
    corpora = (documents(spark, [prose(0, n_words)]) for n_words in (10, 10_000))
    small_model, large_model = (
        fit_language_model(df, width=8, mixing_steps=1) for df in corpora
    )
    assert len(large_model.weights) > len(small_model.weights)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(documents(spark, []), **SMALL_MODEL_CONFIG)
    (row,) = score_texts(documents(spark, ["any words"]), model).collect()
    assert tuple(row) == (0, 3, 0, 0.0, 0.0)
