"""Tests for the toxicity classifier. All abusive texts here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarterbell.llm import queries
from quarterbell.llm.cues import Cue, CueMatcher
from quarterbell.llm.label_model import fit_label_model
from quarterbell.llm.toxicity import fit_toxicity_model
from quarterbell.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    LabellingFunctions,
    parse_lexicon,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    VOCABULARY,
    collect_sorted,
    documents,
    compute_holdout_error_rates,
    make_labels_df,
    prose,
    table_rows,
)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in collect_sorted(
            documents(spark, texts).withColumn("score", model.score())
        )
    ]


def test_holdout_error_rates_are_within_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        scores, data_dir, "toxic"
    )
    assert false_positive_rate <= 0.01 and false_negative_rate <= 0.1
    # Some junk is labelled toxic although no abusive words remain. Prose has no such label noise.
    is_prose = {row["doc_id"]: row["quality"] for row in table_rows(data_dir, "labels")}
    prose_scores = [row for row in scores if is_prose.get(row.doc_id)]
    assert compute_holdout_error_rates(prose_scores, data_dir, "toxic")[1] <= 0.05


def test_classifier_generalises_beyond_labelling_functions_without_labels(spark):
    rng = random.Random(1)
    toxic_words = ["idiot", "vile", "scum", "damn", "zorgle"]
    toxic_texts = [
        f"{prose(seed)} {' '.join(rng.sample(toxic_words, 3))}" for seed in range(80)
    ]
    docs = documents(spark, [*toxic_texts, *map(prose, range(100, 500))])
    model = fit_toxicity_model(docs, make_labels_df(spark, []))
    texts = [prose(900), f"{prose(901)} zorgle", f"{prose(902, 20_000)} Vile, IDIOT!"]
    clean_score, new_word_score, toxic_suffix_score = score_texts(spark, model, texts)
    assert (
        clean_score < 0.05
        and new_word_score > 3 * clean_score
        and toxic_suffix_score > 0.5
    )
    assert max(score_texts(spark, model, EDGE_CASE_TEXTS)) == pytest.approx(clean_score)


def test_lexicons_are_mined_for_an_unknown_language(spark):
    rng = random.Random(2)
    toxic_texts = [
        f"{prose(n)} grözn{rng.choice(SYLLABLES)} {prose(n + 50)}" for n in range(40)
    ]
    docs = documents(spark, [*toxic_texts, *map(prose, range(100, 300))])
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [1, None] * 20 + [0, None] * 100)
    )
    clean_score, unseen_form_score = score_texts(
        spark, model, [prose(900), f"{prose(901)} «GRÖZNUX»"]
    )
    assert clean_score < 0.1 and unseen_form_score > 0.9


def test_near_duplicates_do_not_mask_rare_toxic_words(spark):
    templates = [
        " ".join(f"{word}{suffix}" for word in VOCABULARY[110:]) for suffix in "xy"
    ]
    near_duplicates = [
        f"{template} {prose(seed, 5)}" for template in templates for seed in range(100)
    ]
    rare_texts = [
        f"{prose(seed)} {toxic_word}"
        for seed, toxic_word in enumerate(["grözna", "blurvo"] * 15)
    ]
    docs = documents(
        spark, [*near_duplicates, *rare_texts, *map(prose, range(100, 400))]
    )
    model = fit_toxicity_model(docs, make_labels_df(spark, [1] * 230 + [0] * 300))
    texts = [prose(900), f"{prose(901)} grözna", f"blurvo {prose(902)}", *templates]
    clean_score, *toxic_scores = score_texts(spark, model, texts)
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


def test_near_duplicates_do_not_mask_words_missed_by_labelling_functions(spark):
    rng = random.Random(1)
    toxic_words = ["idiot", "vile", "scum", "damn", "zorgle"]
    template = " ".join(
        f"{word}{suffix}" for word in VOCABULARY[110:] for suffix in "xy"
    )
    near_duplicates = [
        f"{template} idiot vile scum {prose(seed, 5)}" for seed in range(100)
    ]
    rare_texts = [
        f"{prose(seed)} {' '.join(rng.sample(toxic_words, 3))}" for seed in range(80)
    ]
    docs = documents(
        spark, [*near_duplicates, *rare_texts, *map(prose, range(100, 500))]
    )
    model = fit_toxicity_model(docs, make_labels_df(spark, []))
    clean_score, new_word_score = score_texts(
        spark, model, [prose(900), f"{prose(900)} zorgle"]
    )
    assert not model.voters(pa.array(["zorgle"])).any()
    assert clean_score < 0.05 and new_word_score > 3 * clean_score


def test_label_model_recovers_accuracies_and_dependencies():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.1, 0.05, 0.01, 0.15], [0.7, 0.6, 0.8, 0.5, 0.5]])
    flags = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    correlated_flag = flags[:, 4] ^ (rng.random(len(true_labels)) < 0.15)
    votes = np.column_stack([flags, correlated_flag]) @ (1 << np.arange(6))
    patterns, counts = np.unique(votes, return_counts=True)
    model = fit_label_model(patterns, np.full(len(counts), np.nan), counts, 6)
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.flag_rates[:, :5] == pytest.approx(rates, abs=0.02)
    assert model.accuracies[:5] == pytest.approx(
        [true_labels[flag].mean() for flag in flags.T], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.5 and abs(model.correlations[0, 2]) < 0.02
    empirical_posterior = np.array(
        [true_labels[votes == pattern].mean() for pattern in patterns]
    )
    assert (
        np.average(
            np.abs(model.posterior(patterns) - empirical_posterior), weights=counts
        )
        < 0.01
    )


def test_cues_count_distinct_words_and_respect_word_boundaries():
    cues = [Cue("crap "), Cue("idiot"), Cue("idiot", 2), Cue("über")]
    texts = ["scrap crappy", "(CRAP)", "idiot idiot", "idiots/idiotic", "", "ÜBERALL…"]
    hits = CueMatcher(cues)(pa.array(texts))
    assert sorted(zip(hits.texts, hits.cues)) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (3, 2),
        (5, 3),
    ]
    with pytest.raises(ValueError):
        CueMatcher([Cue("ab")])


def test_each_labelling_function_sets_its_own_bit():
    labelling_fns = LabellingFunctions(
        {name: parse_lexicon(v) for name, v in SEED_LEXICONS.items()}, SEED_PATTERNS
    )
    votes = labelling_fns(
        pa.array(["You are such an idiot. Shut up!", "A fine day.", "f**k this trash"])
    )
    names = [
        [name for bit, name in enumerate(labelling_fns.names) if vote >> bit & 1]
        for vote in votes
    ]
    assert names == [
        ["insults", "name_calling", "dismissal"],
        [],
        ["dehumanising", "masked_profanity"],
    ]


def test_model_trained_on_clean_corpus_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        documents(spark, [prose(1), None]), make_labels_df(spark, [0, 0])
    )
    assert max(score_texts(spark, model, [prose(2), None])) < 0.1
