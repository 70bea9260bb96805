"""Table readers, models and settings shared by the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.llm.packing import chunk_documents, pack_chunks
from quarterbell.llm.quality_classifier import fit_quality_model
from quarterbell.llm.samples import in_fold
from quarterbell.llm.toxicity import fit_toxicity_model
from quarterbell.llm.word_tokenizer import WordTokenizer
from quarterbell.storage import Storage

# (number of folds, index of the fold held out from training) for each model.
LANGUAGE_HOLDOUT_FOLD = (7, 2)
QUALITY_HOLDOUT_FOLD = (4, 2)
TOXICITY_HOLDOUT_FOLD = (5, 0)

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table as (doc_id, label)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_tokenizer(
    spark: SparkSession, filename: str, tokenizer_dir: str | None = None
) -> bytes:
    """Read a file from ``tokenizer_dir`` or ``$TOKENIZER_DIR``. Only the driver needs access."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return Storage(spark, path).read_bytes(path)


def fit_quality_scorer(docs: DataFrame, data_dir: str) -> Column:
    """Fit the quality classifier on ``docs`` and their labels, excluding the holdout fold."""
    labels_df = read_labels(docs.sparkSession, data_dir, "quality")
    return fit_quality_model(
        docs, labels_df.filter(~in_fold(*QUALITY_HOLDOUT_FOLD))
    ).score()


def fit_toxicity_scorer(docs: DataFrame, data_dir: str) -> Column:
    """Fit the toxicity classifier on ``docs`` and their labels, excluding the holdout fold."""
    labels_df = read_labels(docs.sparkSession, data_dir, "toxic")
    is_train = ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    return fit_toxicity_model(docs.filter(is_train), labels_df.filter(is_train)).score()


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk of ``docs`` with its token ``ids``, checksum and packed position."""
    return pack_chunks(_tokenize_and_chunk(docs, tokenizer_dir), SEQUENCE_LENGTH)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, with a checksum instead of its ids."""
    return pack_chunks(
        _tokenize_and_chunk(docs, tokenizer_dir).drop("ids"), SEQUENCE_LENGTH
    )


def _tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_json = read_tokenizer(
        docs.sparkSession, PACKING_TOKENIZER_FILE, tokenizer_dir
    ).decode()
    chunks_df = chunk_documents(
        docs, WordTokenizer(tokenizer_json, EOS_TOKEN_ID), SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
