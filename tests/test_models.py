"""Validate approximations against exact results and predictions against held-out outcomes."""

import random
from collections import Counter
from datetime import date, datetime
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterbell.models.anomalies import ANOMALY_INPUT_COLUMNS, score_bars
from quarterbell.models.clusters import cluster_vectors
from quarterbell.models.disclosure_dates import predict_lags
from quarterbell.models.factors import factor_exposures
from quarterbell.models.forecast_beats import predict_beats
from quarterbell.models.linear import fit_probability, fit_regression
from quarterbell.models.neighbours import find_nearest_peers
from quarterbell.models.reschedules import predict_reschedule_probability
from quarterbell.models.volumes import predict_volumes
from quarterbell.operators.quotes import first_bars, latest_bars
from quarterbell.plans import models, quotes, requests
from quarterbell.plans.archive import Archive
from quarterbell.plans.archive_sql import DISCLOSURE_ORDER, amount, day, build_statement
from quarterbell.plans.statements_sql import EARNINGS_SURPRISE
from tests.support import assert_same_rows, collect_tuples, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def exact(data_dir, query):
    return run_sql(data_dir, build_statement(query))[1]


@pytest.fixture(scope="module")
def true_vectors(large_dir):
    growth_rows = exact(
        large_dir, "from growths qualify count(*) over (partition by code) >= 100"
    )
    (codes, row_idx), (days, col_idx) = (
        np.unique([row[i] for row in growth_rows], return_inverse=True) for i in (0, 1)
    )
    matrix = np.zeros((len(codes), len(days)))
    matrix[row_idx, col_idx] = np.log([growth for *_, growth in growth_rows]).clip(
        -0.2, 0.2
    )
    return dict(zip(codes.tolist(), unit(matrix)))


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vector_df(spark, matrix):
    vectors = {
        f"{i:04d}": vector for i, vector in enumerate(unit(np.array(matrix, float)))
    }
    rows = [(code, vector.tolist()) for code, vector in vectors.items()]
    return (
        spark.createDataFrame(rows, "code string, vector array<double>").checkpoint(),
        vectors,
    )


def compute_roc_auc(scores_and_labels):
    positive_scores, negative_scores = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def check_peers(peers_df, vectors, n_peers=5):
    n_peers, rows = min(n_peers, len(vectors) - 1), collect_tuples(peers_df)
    assert [row[:2] for row in rows] == [
        (code, n + 1) for code in sorted(vectors) for n in range(n_peers)
    ]
    assert len({(code, peer) for code, _, peer, _ in rows if code != peer}) == len(rows)
    similarities = np.array([similarity for *_, similarity in rows])
    assert similarities == pytest.approx(
        [vectors[code] @ vectors[peer] for code, _, peer, _ in rows], abs=1e-9
    )
    assert (np.diff(similarities.reshape(-1, n_peers)) <= 0).all()
    matrix = np.array(list(vectors.values()))
    optimal_sum = np.sort(matrix @ matrix.T - 3 * np.eye(len(matrix)))[
        :, -n_peers:
    ].sum()
    assert similarities.sum() >= optimal_sum - 0.06 * abs(optimal_sum) - 1e-9


def check_clusters(assignments_df, vectors, n_clusters):
    codes, labels, distances = map(np.array, zip(*collect_tuples(assignments_df)))
    assert codes.tolist() == sorted(vectors) and len(set(labels)) == n_clusters
    assert all(label == min(codes[labels == label]) for label in set(labels))
    matrix = np.array([vectors[code] for code in codes])
    centroid_distances = {
        label: np.linalg.norm(matrix - matrix[labels == label].mean(0), axis=1)
        for label in set(labels)
    }
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-6
    )
    assert (
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-6
    ).mean() >= 0.95
    assert (distances**2).sum() <= 0.9 * ((matrix - matrix.mean(0)) ** 2).sum() + 1e-9


def check_factors(exposures_df, vectors, n_factors):
    matrix = np.array([vectors[code] for code in sorted(vectors)])
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    actual = np.array([row[2:] for row in collect_tuples(exposures_df)]).reshape(
        len(matrix), n_factors, 2
    )
    expected = matrix @ components[:n_factors].T
    signs = np.sign((actual[:, :, 0] * expected).sum(axis=0))
    assert actual[:, :, 0] == pytest.approx(expected * signs, abs=1e-6)
    assert actual[0, :, 1] == pytest.approx(
        singular_values[:n_factors] ** 2 / len(matrix)
    )


def test_approx_peers_are_near_optimal(spark, large_dir, true_vectors):
    check_peers(models.approx_similar_issuers(spark, large_dir), true_vectors)


def test_peer_search_handles_noise_small_blocks_and_duplicates(spark, as_on_a_cluster):
    noise = np.random.default_rng(1).normal(size=(600, 40))
    df, vectors = make_vector_df(spark, [*noise, *[noise[0]] * 300])
    check_peers(find_nearest_peers(df, 5, block_rows=16), vectors)


@pytest.mark.parametrize(
    "matrix", [[[1, 0], [-1, 0]], [[1, 0], [1, 0], [0, 1], [-1, 1]]]
)
def test_peer_search_returns_all_other_codes_for_small_inputs(spark, matrix):
    df, vectors = make_vector_df(spark, matrix)
    check_peers(find_nearest_peers(df, 5), vectors)


def test_clusters_are_converged_and_compact(spark, large_dir, true_vectors):
    check_clusters(
        models.cluster_issuers_by_returns(spark, large_dir), true_vectors, 17
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 18])
def test_duplicate_vectors_do_not_produce_empty_clusters(spark, n_distinct):
    distinct_vectors = np.random.default_rng(2).normal(size=(n_distinct, 500))
    df, vectors = make_vector_df(
        spark, [*distinct_vectors, *[distinct_vectors[0]] * 100]
    )
    check_clusters(cluster_vectors(df, 17), vectors, min(n_distinct, 17))


def test_factors_match_exact_svd(spark, large_dir, true_vectors):
    check_factors(models.return_factors(spark, large_dir), true_vectors, 3)


@pytest.mark.parametrize("max_gram_dates", [10, 1_000])
@pytest.mark.parametrize("rank", [1, 2, 5])
def test_factor_count_is_capped_at_matrix_rank(spark, rank, max_gram_dates):
    rng = np.random.default_rng(3)
    df, vectors = make_vector_df(
        spark, rng.normal(size=(9, rank)) @ rng.normal(size=(rank, 120))
    )
    check_factors(factor_exposures(df, 3, max_gram_dates), vectors, min(rank, 3))


def test_coverage_estimates_are_within_tolerance(spark, large_dir):
    exact_counts = exact(
        large_dir,
        """select period, count(*), count(distinct code), count(distinct (code, quote_date))
        from (
            select *, unnest([
                strftime(quote_date, '%Y-%m'), year(quote_date)::text, 'all']) as period
            from typed_quotes where code <> '' and quote_date is not null)
        group by period order by period""",
    )
    estimates = collect_tuples(quotes.approx_quote_coverage(spark, large_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_turnover_quantiles_are_within_rank_tolerance(spark, large_dir):
    query = (
        "select date_trunc('month', quote_date)::date, list(turnover_value) from bars"
    )
    turnover_by_month = dict(
        exact(large_dir, f"{query} where turnover_value > 0 group by all")
    )
    estimates = collect_tuples(quotes.approx_turnover_quantiles(spark, large_dir))
    assert [row[:2] for row in estimates] == [
        (month, len(turnover_by_month[month])) for month in sorted(turnover_by_month)
    ]
    for month, _, *quantiles in estimates:
        ranks = [
            np.mean(np.array(turnover_by_month[month]) <= quantile)
            for quantile in quantiles
        ]
        assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark, folder):
    expected_counts = {"hot": 10_000, "one percent": 300, "One percent": 301}
    codes = [*Counter(expected_counts | {"too rare": 149}).elements()]
    codes += map(str, range(30_000 - len(codes)))
    random.Random(4).shuffle(codes)
    for part in range(3):
        folder.add(
            "api_requests",
            *(
                {"endpoint": "info", "code": code}
                for code in [*codes[part::3], "", None]
            ),
        )
    result_df = requests.approx_most_requested_codes(spark, str(folder))
    assert dict(collect_tuples(result_df, "code", "approx_requests")) == pytest.approx(
        expected_counts, abs=75
    )
    assert set(collect_tuples(result_df, "endpoint_requests")) == {(30_000,)}


def test_disclosure_date_predictions_outperform_median_baseline(spark, large_dir):
    periods = exact(
        large_dir,
        "select code, period_end, min(disclosed_date) from reports group by all",
    )
    cutoff = date(2024, 1, 1)
    median_lag = median(
        (filed - end).days for _, end, filed in periods if filed < cutoff
    )
    actual_lags = {
        (code, end): (filed - end).days for code, end, filed in periods if end >= cutoff
    }
    predictions = collect_tuples(models.predict_disclosure_dates(spark, large_dir))
    assert [row[:2] for row in predictions] == sorted(actual_lags)
    total_abs_error = sum(
        abs(lag - actual_lags[code, end]) for code, end, lag in predictions
    )
    assert total_abs_error <= 0.6 * sum(
        abs(lag - median_lag) for lag in actual_lags.values()
    )


def test_reschedule_predictions_meet_auc_threshold(spark, large_dir):
    result_df = models.predict_reschedules(spark, large_dir)
    labels_query = """select code, fiscal_year_end, fiscal_quarter, count(distinct event_date) > 1
        from plan_rows group by all having min(fetched_at) >= date '2024-01-01'"""
    assert_same_rows(
        result_df.drop("probability").collect(), exact(large_dir, labels_query)
    )
    assert compute_roc_auc(collect_tuples(result_df, "probability", "moved")) >= 0.65


def test_forecast_beat_predictions_meet_auc_threshold(spark, large_dir):
    result_df = models.predict_forecast_beats(spark, large_dir)
    labels_query = f"""
        select c.code, year_end, s.profit > forecast
        from (
            select code, disclosed_date, {day("current_fiscal_year_end_date")} as year_end,
                {amount("forecast_profit")} as forecast
            from reports
            where type_of_current_period = '2Q' and year_end is not null and forecast is not null
            qualify row_number() over (
                partition by code, year_end order by {DISCLOSURE_ORDER}) = 1) c
        left join ({EARNINGS_SURPRISE}) s on s.code = c.code and period_end = year_end
        where c.disclosed_date >= date '2023-10-01'"""
    assert_same_rows(
        result_df.drop("probability").collect(), exact(large_dir, labels_query)
    )
    assert compute_roc_auc(collect_tuples(result_df, "probability", "beat")) >= 0.6


def test_volume_predictions_outperform_last_value_baseline(spark, large_dir):
    baseline_query = """select code, quote_date, ln(volume), ln(lag(volume) over past)
        from bars where volume > 0
        window past as (partition by code order by quote_date)
        qualify row_number() over past > 20 and quote_date >= date '2024-07-01'"""
    predictions = collect_tuples(models.predict_trading_volume(spark, large_dir))
    baseline = exact(large_dir, baseline_query)
    assert_same_rows((row[:3] for row in predictions), (row[:3] for row in baseline))
    model_error, baseline_error = (
        np.linalg.norm([row[2] - row[3] for row in rows])
        for rows in (predictions, baseline)
    )
    assert model_error <= 0.85 * baseline_error


def test_predictions_have_no_lookahead_bias(spark, data_dir):
    archive = Archive(spark, data_dir)
    as_of_date = date(2024, 8, 9)

    def assert_unchanged(masked, full, *ignored_columns):
        masked, full = (
            collect_tuples(df.drop(*ignored_columns)) for df in (masked, full)
        )
        keys = {row[:-1] for row in masked}
        assert masked
        assert_same_rows(masked, [row for row in full if row[:-1] in keys])

    plans_df = archive.plan_rows()
    cutoff = date(2024, 1, 1)
    known_plans_df = plans_df.filter(F.col("fetched_at") < datetime(2024, 7, 1))
    assert_unchanged(
        predict_reschedule_probability(known_plans_df, cutoff),
        predict_reschedule_probability(plans_df, cutoff),
        "moved",
    )

    reports_df = archive.reports()
    disclosed_date = F.col("disclosed_date")
    delayed_df = reports_df.withColumn(
        "disclosed_date",
        F.when(disclosed_date < cutoff, disclosed_date).otherwise(disclosed_date + 9),
    )
    assert_unchanged(predict_lags(delayed_df, cutoff), predict_lags(reports_df, cutoff))
    cutoff = date(2023, 10, 1)
    known_reports_df = reports_df.filter(disclosed_date <= date(2023, 11, 10))
    assert_unchanged(
        predict_beats(known_reports_df, cutoff),
        predict_beats(reports_df, cutoff),
        "beat",
    )

    bars_df = archive.bars("volume")
    announcements_df = archive.issuer_announcements()
    cutoff = date(2024, 7, 1)
    quote_date = F.col("quote_date")
    known_bars_df = bars_df.filter(quote_date <= as_of_date).withColumn(
        "volume", bars_df.volume * F.when(quote_date < as_of_date, 1).otherwise(7)
    )
    known_announcements_df = announcements_df.filter(
        F.to_date("first_seen") < as_of_date
    )
    assert_unchanged(
        predict_volumes(known_bars_df, known_announcements_df, cutoff),
        predict_volumes(bars_df, announcements_df, cutoff),
        "log_volume",
    )


def test_flags_injected_feed_errors_but_not_earnings_moves(spark):
    # Synthetic errors: a misplaced decimal point, a split with no adjustment factor, a zero price.
    closes = 1_000 * np.exp(np.random.default_rng(5).normal(0, 0.01, 200).cumsum())
    closes[30] *= 10
    for start, ratio in ((60, 0.5), (90, 0.5), (120, 1.2), (150, 1.2)):
        closes[start:] *= ratio
    closes[180] = 0
    days = [date.fromordinal(738_000 + offset) for offset in range(200)]
    rows = [
        ("1", days[i], close, close, close, close, 0.5 if i == 90 else 1.0)
        for i, close in enumerate(closes.tolist())
    ]
    scored_rows = score_bars(
        spark.createDataFrame(rows, ["code", "quote_date", *ANOMALY_INPUT_COLUMNS]),
        spark.createDataFrame([("1", days[119])], ["code", "disclosed_date"]),
    ).collect()
    assert len(scored_rows) == 200 and all(0 <= row.score <= 1 for row in scored_rows)
    assert {
        days.index(row.quote_date): row.cause for row in scored_rows if row.cause
    } == {
        30: "mistyped_price",
        60: "missed_split",
        150: "unexplained_jump",
        180: "impossible_prices",
    }


def test_ignores_earnings_drop_and_flags_typo_before_no_trade_day(spark, folder):
    # The mistyped price and the split with no adjustment factor are synthetic.
    closes = 1_000 * np.exp(np.random.default_rng(7).normal(0, 0.02, 200).cumsum())
    closes[50:] *= 0.7
    closes[100:] *= 0.5
    closes[150], closes[151] = closes[150] * 10, np.nan
    days = [date.fromordinal(738_000 + offset) for offset in range(200)]
    bars = (
        {
            "code": "1",
            "quote_date": str(day),
            **dict.fromkeys(ANOMALY_INPUT_COLUMNS[:4], str(close)),
        }
        for day, close in zip(days, closes)
    )
    filing = {
        "local_code": "1",
        "disclosure_number": "1",
        "disclosed_date": str(days[49]),
    }
    folder.add("daily_quotes", *bars).add("fin_statements", filing)
    flagged_df = models.score_quote_anomalies(spark, str(folder)).filter("score >= 0.5")
    assert collect_tuples(flagged_df, "quote_date", "cause") == [
        (days[100], "missed_split"),
        (days[150], "mistyped_price"),
    ]


def test_linear_models_fit_small_training_sets(spark):
    train_df = spark.createDataFrame(
        [(-1.0, False), (1.0, True), (2.0, True)], ["x", "y"]
    )
    x, y = train_df["x"], train_df["y"]
    for fit in (fit_probability, fit_regression):
        low, middle, high = (
            value for (value,) in train_df.select(fit(train_df, [x], y)).collect()
        )
        assert low < middle < high
    assert (
        train_df.select(fit_probability(train_df.filter(y), [x], y)).first()[0] == 0.75
    )


def test_flagged_vendor_bars_match_later_corrections(spark, data_dir):
    raw_df = Archive(spark, data_dir).raw("vendor_quotes")
    first, latest = (
        {
            row[:2]: np.array(row[2:7], float)
            for row in deduplicate(raw_df, ANOMALY_INPUT_COLUMNS).collect()
        }
        for deduplicate in (first_bars, latest_bars)
    )
    corrected_keys = {
        key for key in first if (np.abs(first[key] - latest[key]) > 0).any()
    }
    scored_df = models.score_vendor_quotes(spark, data_dir)
    flagged_keys = set(
        collect_tuples(scored_df.filter("score >= 0.5"), "code", "quote_date")
    )
    assert (
        len(corrected_keys & flagged_keys)
        >= 0.85 * max(len(corrected_keys), len(flagged_keys))
        > 0
    )
