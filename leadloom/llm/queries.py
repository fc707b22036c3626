"""Queries that run each operator with its production settings on a full table in a data directory.

Large outputs are reported as digests so that runs or implementations can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.bpe import encode_documents
from leadloom.llm.chat_digests import summarize_paths
from leadloom.llm.chat_template import parse_formatted_chats
from leadloom.llm.columns import select_and_cast
from leadloom.llm.embedding_duplicates import group_similar_embeddings
from leadloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from leadloom.llm.lines import drop_boilerplate_lines
from leadloom.llm.near_duplicates import group_near_duplicates
from leadloom.llm.packing import pack_documents
from leadloom.llm.quality import BASE_RULES, evaluate_quality
from leadloom.llm.repeats import remove_repeats
from leadloom.llm.reply_trees import format_reply_chains
from leadloom.llm.search import quantize, find_top_inner_products
from leadloom.llm.secrets import CREDENTIAL_PATTERNS, find_secrets
from leadloom.llm.shingles import SimilarityConfig
from leadloom.llm.spill_trees import ForestConfig
from leadloom.llm.toxicity import fit_toxicity, score_toxicity
from leadloom.llm.vectors import quantized
from leadloom.llm.whitening import WhitenedVectors

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7

_VECTOR_TYPE = "array<double>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as `kind:start:end` and count strong-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    strong_kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if not pattern.weak]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, parse them back, and summarize their turns and loss masks."""
    return summarize_paths(parse_formatted_chats(format_reply_chains(turns))).drop(
        "branch"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents and return per-document counts and digests."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return counts and digests."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return find_top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_file(), decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=False
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules, and whether it is kept."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group same-label embeddings at cosine similarity 0.93 and flag those to keep."""
    groups = group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), ForestConfig(0.93)
    )
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each quantized embedding, with fit diagnostics."""
    typed = select_and_cast(
        read_table(spark, data_dir, "embeddings"), vec_id="long", embedding=_VECTOR_TYPE
    )
    vectors = typed.select(
        "vec_id", quantized("embedding", 64, 1_000_000).alias("vector")
    )
    fitted = WhitenedVectors(vectors, components=16, count_copies=False)
    whitened = fitted.rows(deviation=fitted.moments.scaled_deviation(F.col("vector")))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fitted.moments.weight).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(fitted.model.explained)[F.col("pos")].alias("explained"),
        F.lit(fitted.identity_error()).alias("identity_error"),
    )


def hard_negative_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine the five hardest negatives for every 100th embedding and its top five positives."""
    typed = select_and_cast(
        embeddings, vec_id="long", label="string", embedding=_VECTOR_TYPE
    )
    vectors = typed.select(
        "vec_id", "label", quantized("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(
        vectors.where("vec_id % 100 = 0"), vectors, MiningConfig(5, 5, 80, 100)
    )
