import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quarterbell.llm import queries
from quarterbell.llm.quality_rules import (
    RiskConfig,
    allowance,
    apply_quality_rules,
    calibrate_cutoffs,
    compute_text_metrics,
)
from quarterbell.llm.queries_sql import TEXT_METRICS_SQL
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    run_document_sql,
    make_document_table,
    documents,
    make_labels_df,
    prose,
    table_rows,
)
from tests.support import assert_same_rows


def test_text_metrics_match_sql(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, prose(1, 49), prose(1, 50)]
    texts += [
        "a b c " * 10 + " ".join(map(str, range(n_other))) for n_other in (29, 30)
    ]
    texts += ["".join(rng.choices("ab  \n", k=rng.randrange(60))) for _ in range(300)]
    table = make_document_table(texts, lang=["en"] * len(texts))
    metrics_df = compute_text_metrics(spark.createDataFrame(table)).drop(
        "stratum", "n_lines", "n_capitals"
    )
    assert_same_rows(metrics_df.collect(), run_document_sql(table, TEXT_METRICS_SQL))


def test_job_keeps_good_documents_and_drops_junk(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    quality = {row["doc_id"]: row["quality"] for row in table_rows(data_dir, "labels")}
    rows = queries.quality_rule_verdicts(spark, data_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    good_kept = [
        row.kept for row in rows if quality.get(row.doc_id) == 1 and not row.base_failed
    ]
    junk_kept = [row.kept for row in rows if quality.get(row.doc_id) == 0]
    assert (
        sum(good_kept) / len(good_kept) >= 0.99
        and sum(junk_kept) / len(junk_kept) <= 0.02
    )


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    metrics_df = compute_text_metrics(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


@pytest.mark.parametrize("chance", [Fraction(1, 20), Fraction(1, 2)])
def test_allowance_matches_exact_binomial_bound(spark, chance):
    def compute_exact_bound(n_trials):
        k, pmf = 0, (1 - chance) ** n_trials
        cdf = pmf
        while cdf <= Fraction(1, 80):
            pmf *= Fraction(n_trials - k, k + 1) * chance / (1 - chance)
            k, cdf = k + 1, cdf + pmf
        return k

    sizes = [0, 1, 85, 86, 500, 2500]
    trials_df = spark.range(1).select(F.explode(F.lit(sizes)).alias("n"))
    actual = trials_df.select(allowance(F.col("n"), float(chance), 1 / 80)).collect()
    assert [k for (k,) in actual] == list(map(compute_exact_bound, sizes))


def test_false_rejection_bound_holds_in_all_strata_simultaneously(spark):
    """Good documents have uniform metrics, so each cutoff's true false rejection rate is known."""
    df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id as doc_id",
        "id % 40 as stratum",
        "false as base_failed",
        "int(id < 40000) as label",
    )
    exponent = 0.1 + 0.9 * F.col("label")
    df = df.withColumns(
        {"x": F.pow(F.rand(1), exponent), "y": F.pow(F.rand(99), exponent)}
    )
    risk = RiskConfig(false_rejection=0.1, confidence=0.99, cost_of_good_text=0)
    cutoffs = calibrate_cutoffs(
        df.drop("label"), df, {"x": "x", "y": "y"}, risk
    ).collect()
    assert len(cutoffs) == 80
    rejection_rates = [
        1 - math.prod(row.cutoff for row in cutoffs if row.stratum == n)
        for n in range(40)
    ]
    assert 0.03 < min(rejection_rates) and max(rejection_rates) <= 0.1


def test_cutoffs_are_calibrated_per_stratum_or_skipped(spark):
    def make_text_with_symbols(seed):
        return prose(seed).replace(" ", "# ")

    texts = [*map(prose, range(150)), *map(make_text_with_symbols, range(150, 330))]
    langs = [None] * 170 + ["code"] * 150 + ["rare"] * 10
    labels = [1] * 150 + [0, None] * 10 + [1] * 150 + [0] * 10
    docs = documents(spark, texts, lang=langs, words=texts, kept=labels)
    rows = collect_sorted(apply_quality_rules(docs, make_labels_df(spark, labels)))
    assert [row.kept for row in rows] == [True] * 150 + [False] * 20 + [True] * 160
    assert "symbols" in rows[151].failed_rules
