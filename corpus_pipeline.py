"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage writes to a subdirectory of the output. Rerun with the same output directory to resume an
interrupted run; resuming fails if the input files or the settings have changed.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, whatever their names, and update `n_chars` when they modify the text.
Rows with a null id get no special handling. Very long texts are not split: each is processed by a
single task. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.columns import WHITESPACE, WORD_CHARACTER, Documents
from leadloom.llm.lines import LineRules, drop_boilerplate_lines
from leadloom.llm.near_duplicates import drop_near_duplicates
from leadloom.llm.packing import pack_documents
from leadloom.llm.quality import PROSE_RULES, evaluate_quality
from leadloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    read_table,
    tokenizer_file,
)
from leadloom.llm.secrets import CREDENTIAL_PATTERNS, find_secrets, redact_text
from leadloom.llm.shingles import SimilarityConfig
from leadloom.operators.key_filter import KeyFilter
from leadloom.session import build_session
from leadloom.sinks.files import fingerprint
from leadloom.sinks.publishing import publish_once, require_same_run
from leadloom.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

SIMILARITY = SimilarityConfig(threshold=0.8, shingle_words=5)
MIN_WORDS = next(rule.at_least for rule in PROSE_RULES if rule.name == "too_short")


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Keeps duplicates."""
    documents = Documents(docs)
    return documents.with_results(evaluate_quality(documents.rows).where("kept"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document.

    Documents that end up below the minimum word count are dropped, as are null and empty ones.
    Duplicate rows count as one document and are retained.
    """
    documents = Documents(docs)
    min_words_pattern = rf"\A(?:[{WHITESPACE}]*+{WORD_CHARACTER}++){{{MIN_WORDS}}}"
    cleaned_df = drop_boilerplate_lines(documents.rows).where(
        F.col("text").rlike(min_words_pattern)
    )
    return documents.with_text(cleaned_df, F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Keeps all texts without words."""
    return drop_near_duplicates(docs, SIMILARITY)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and their linked parts with a redaction marker.

    No rows are dropped, and null text becomes empty. Only texts containing secrets are shuffled.
    """
    documents = Documents(docs)
    keyed_df = documents.rows.withColumn("row", F.concat_ws(":", *Documents.KEY))
    flagged_df = find_secrets(keyed_df).where("size(secrets) > 0")
    secrets_df = materialize(flagged_df.select("row", "secrets").distinct())
    keyed_df = KeyFilter(secrets_df, "row").attach(keyed_df, secrets_df)
    return documents.with_text(
        keyed_df, redact_text(F.col("text"), F.coalesce("secrets", F.array()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    return pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to `<output>/<stage>`.

    The output defaults to a new scratch directory. Stages already completed in `output` are
    skipped, provided that the input files and settings are unchanged.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    if output:
        require_same_run(spark, output, {"input": fingerprint(docs), **_get_settings()})
    for name, stage in STAGES:
        published = publish_once(
            spark, output_dir, name, partial(_write, stage, docs, sf_dir)
        )
        log.info("%s is complete", published.path)
        docs = spark.read.parquet(published.path)
    return docs


def _get_settings() -> dict[str, str]:
    settings = {
        "stages": [name for name, _ in STAGES],
        "quality rules": PROSE_RULES,
        "line rules": LineRules(),
        "similarity": SIMILARITY,
        "secrets": CREDENTIAL_PATTERNS,
        "packing": (tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID),
    }
    return {name: repr(value) for name, value in settings.items()}


def _write(stage: Callable, docs: DataFrame, sf_dir: str, path: str) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
