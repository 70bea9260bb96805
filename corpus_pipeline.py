"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

Each stage takes (spark, docs, sf_dir), trains only on its input documents, and reads their labels
from ``sf_dir``. The first three stages return full rows, preserving all input columns and nulls.
Null text is treated as an empty string. Duplicate rows get the same score from each classifier and
are removed during near-duplicate removal. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbell.llm import corpus
from quarterbell.llm.simhash import drop_near_duplicates
from quarterbell.runtime import resolve_output_dir, repartition_small_scan


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.filter(
        corpus.fit_quality_scorer(docs, sf_dir) >= corpus.QUALITY_THRESHOLD
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier flags."""
    return docs.filter(
        corpus.fit_toxicity_scorer(docs, sf_dir) < corpus.TOXICITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, and assign each chunk a position in a training sequence."""
    return corpus.tokenize_and_pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in ``output_dir/<name>``."""
    output_root = resolve_output_dir(spark, output_dir)
    df = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, repartition_small_scan(df, "doc_id"), sf_dir).write.parquet(
            f"{output_root}/{name}"
        )
        df = spark.read.parquet(f"{output_root}/{name}")
    return df
