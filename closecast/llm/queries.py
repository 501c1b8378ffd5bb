"""Queries that run each operator on its table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). See
each operator's docstring for edge cases. Every query calls ``limit_arrow_batch_size``, which
changes the session configuration and does not restore it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.llm.byte_bpe import ByteBpe
from closecast.llm.chats import ChatFormatter
from closecast.llm.copied_bytes import SubstringDeduplicator
from closecast.llm.language_id import LanguageBloomFilters
from closecast.llm.mixing import SourceMixer, assign_cyclic_weights
from closecast.llm.near_duplicates import JaccardJoin
from closecast.llm.neighbours import NeighbourSearch
from closecast.llm.quality_classifier import QualityClassifier
from closecast.llm.quality_rules import QualityRules
from closecast.llm.repeated_text import TextDeduplicator
from closecast.llm.tables import read_table, vocabulary_file
from closecast.llm.tasks import limit_arrow_batch_size
from closecast.llm.token_files import read_token_files, write_token_files
from closecast.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_MODULUS = 20


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin().components(read_production_table(spark, data_dir, "documents"))


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and CRC-32."""
    docs = read_production_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, output_dir, tokenizer, END_ID, word_by_word=True)
    tokens = read_token_files(spark, output_dir, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_production_table(spark, data_dir, "embeddings")
    return NeighbourSearch().search(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and perplexity, and whether it passes the quality rules."""
    return QualityRules().judge(read_production_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs = read_production_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    docs = read_production_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return TextDeduplicator().remove(docs).withColumn("removed_chars", removed_chars)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with Bloom filters fitted on a 75% training split."""
    docs = read_production_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageBloomFilters.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format chats as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return ChatFormatter().format(
        read_production_table(spark, data_dir, "conversations")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on an 80% training split."""
    docs = read_production_table(spark, data_dir, "documents")
    return (
        train_quality_classifier(docs, read_production_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            _in_fold(0, of=5).alias("held_out"),
            "score",
            (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = read_production_table(spark, data_dir, "documents")
    plan = SourceMixer().plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def copied_byte_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    deduplicated = SubstringDeduplicator().remove(
        read_production_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def read_production_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the session's Arrow batch size, then read a table from the data directory."""
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier, holding out 20% of the labels."""
    return QualityClassifier.fit(docs, labels.filter(~_in_fold(0, of=5)))


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.

    Each row's token ids are little-endian 32-bit integers. If the round trip is lossless,
    ``decoded_sha256`` equals the SHA-256 of the original text.
    """
    bpe = ByteBpe.from_file(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
