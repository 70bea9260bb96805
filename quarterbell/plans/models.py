"""Machine learning jobs. Predictive models are trained only on archive data before the cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbell.models.anomalies import ANOMALY_INPUT_COLUMNS, score_bars
from quarterbell.models.clusters import cluster_vectors
from quarterbell.models.disclosure_dates import predict_lags
from quarterbell.models.factors import factor_exposures
from quarterbell.models.forecast_beats import predict_beats
from quarterbell.models.neighbours import find_nearest_peers
from quarterbell.models.reschedules import predict_reschedule_probability
from quarterbell.models.vectors import build_return_vectors
from quarterbell.models.volumes import predict_volumes
from quarterbell.operators.quotes import first_bars
from quarterbell.plans.archive import Archive


def predict_disclosure_dates(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each period's disclosure date, to populate the calendar before one is announced."""
    return predict_lags(Archive(spark, data_dir).reports(), cutoff)


def predict_reschedules(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the probability that a newly scheduled date changes, to flag it as tentative."""
    return predict_reschedule_probability(Archive(spark, data_dir).plan_rows(), cutoff)


def predict_forecast_beats(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict, as of the half-year report, how likely a company is to beat its profit forecast."""
    return predict_beats(Archive(spark, data_dir).reports(), cutoff)


def predict_trading_volume(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast each code's next daily volume from its history and the earnings calendar."""
    archive = Archive(spark, data_dir)
    return predict_volumes(
        archive.bars("volume"), archive.issuer_announcements(), cutoff
    )


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bars for anomalies that suggest feed errors rather than real moves around earnings."""
    archive = Archive(spark, data_dir)
    return score_bars(archive.bars(*ANOMALY_INPUT_COLUMNS), archive.disclosures())


def score_vendor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the secondary vendor's bars as first delivered, to flag those not yet reliable."""
    archive = Archive(spark, data_dir)
    vendor_bars = first_bars(archive.raw("vendor_quotes"), ANOMALY_INPUT_COLUMNS)
    return score_bars(vendor_bars, archive.disclosures())


def approx_similar_issuers(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find each code's approximate nearest neighbours by return similarity.

    The earnings dates of these peers are also relevant to the code.
    """
    return find_nearest_peers(
        build_return_vectors(Archive(spark, data_dir).returns()), peers
    )


def cluster_issuers_by_returns(
    spark: SparkSession, data_dir: str, *, clusters: int = 17
) -> DataFrame:
    """Cluster codes by return co-movement, as an alternative to the official sectors."""
    return cluster_vectors(
        build_return_vectors(Archive(spark, data_dir).returns()), clusters
    )


def return_factors(
    spark: SparkSession, data_dir: str, *, factors: int = 3
) -> DataFrame:
    """Estimate the main common factors of daily returns and each code's exposure to them."""
    return factor_exposures(
        build_return_vectors(Archive(spark, data_dir).returns()), factors
    )
