"""Queries that run each operator on a full corpus table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.llm import corpus, sharding
from quarterbell.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    sample_weakly_labelled_pages,
)
from quarterbell.llm.language_model import fit_language_model, score_texts
from quarterbell.llm.neighbours import find_nearest_neighbours
from quarterbell.llm.piece_model import PieceModel
from quarterbell.llm.quality_rules import apply_quality_rules
from quarterbell.llm.ranks import with_group_rank
from quarterbell.llm.samples import in_fold
from quarterbell.llm.sentence_pieces import round_trip
from quarterbell.llm.simhash import find_near_duplicate_groups
from quarterbell.llm.words import TOKEN_ID_DTYPE
from quarterbell.runtime import (
    checkpoint_without_stats,
    resolve_output_dir,
    repartition_small_scan,
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*corpus.LANGUAGE_HOLDOUT_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, using attention over its passages."""
    docs = _read_documents(spark, data_dir)
    score = corpus.fit_quality_scorer(docs, data_dir)
    return _verdicts(docs, score, corpus.QUALITY_THRESHOLD, corpus.QUALITY_HOLDOUT_FOLD)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a consecutive position, ``slot``, within that shard.

    The slot map is saved in ``map_dir``. Later runs on the same directory update it incrementally.
    """
    spec = sharding.document_record_spec()
    docs = corpus.read_table(spark, data_dir, "documents")
    sizes = docs.select(
        "doc_id", spec.size.alias("size"), spec.group.alias("text_crc32")
    )
    sizes = checkpoint_without_stats(sizes)
    spec = sharding.RecordSpec("text_crc32", "doc_id", "size")
    store = sharding.SlotMapStore(spark, resolve_output_dir(spark, map_dir))
    slot_map = sharding.rebalance(sizes, spec, store, n_shards)
    sharded = sizes.withColumns(
        {"law": F.lit("bytes"), "shard": slot_map.shard_of(spec)}
    )
    return with_group_rank(
        sharded, "shard", ["doc_id", "text_crc32"], "slot"
    ).withColumns(
        {
            "grown_shard": F.lit(None).cast("int"),
            "virtual_slot": slot_map.slot_of(spec),
            "map_version": F.lit(slot_map.version),
        }
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a weakly supervised linear classifier."""
    docs = _read_documents(spark, data_dir)
    score = corpus.fit_toxicity_scorer(docs, data_dir)
    return _verdicts(
        docs, score, corpus.TOXICITY_THRESHOLD, corpus.TOXICITY_HOLDOUT_FOLD
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    model = PieceModel.parse(
        corpus.read_tokenizer(spark, corpus.SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    vectors = corpus.read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    ).rows


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest: the sequence and offset of every document chunk."""
    return corpus.build_packing_manifest(
        _read_documents(spark, data_dir), tokenizer_dir
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the cutoffs calibrated for its language."""
    docs = corpus.read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, corpus.read_labels(spark, data_dir, "quality")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark up their main content."""
    pages = repartition_small_scan(
        corpus.read_table(spark, data_dir, "pages"), "page_id"
    )
    texts = extract_main_text(
        pages, fit_token_weights(sample_weakly_labelled_pages(pages))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        corpus.read_table(spark, data_dir, "documents"), "doc_id"
    )


def _verdicts(
    docs: DataFrame, score: Column, threshold: float, holdout_fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout_fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
