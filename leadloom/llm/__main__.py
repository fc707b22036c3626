"""CLI for the corpus operators. Each command reads Parquet and writes a new Parquet directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm import toxicity
from leadloom.llm.bpe import decode_documents, encode_documents
from leadloom.llm.columns import Documents
from leadloom.llm.embedding_duplicates import group_similar_embeddings
from leadloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from leadloom.llm.lines import LineIndex, drop_boilerplate_lines
from leadloom.llm.near_duplicates import drop_near_duplicates
from leadloom.llm.packing import assemble_sequences, pack_documents
from leadloom.llm.quality import evaluate_quality
from leadloom.llm.repeat_groups import repeat_groups
from leadloom.llm.repeats import remove_repeats
from leadloom.llm.reply_trees import format_reply_chains, format_reply_trees
from leadloom.llm.search import quantize, find_top_inner_products
from leadloom.llm.secrets import find_secrets, redact_text
from leadloom.llm.shingles import SimilarityConfig
from leadloom.llm.spill_trees import ForestConfig
from leadloom.llm.vectors import quantized
from leadloom.llm.whitening import WhitenedVectors, load_whitening, save_whitening
from leadloom.session import build_session
from leadloom.sinks.files import fingerprint

Arguments = argparse.Namespace

_CLI_OPTIONS = {
    "--index": {"help": "a line index of earlier batches, to which the input is added"},
    "--threshold": {
        "type": float,
        "default": SimilarityConfig.threshold,
        "help": "the least similarity",
    },
    "--min-bytes": {
        "type": int,
        "default": 50,
        "help": "the shortest passage that counts",
    },
    "--model": {"required": True, "help": "the folder of the model"},
    "--labels": {
        "help": "a table of doc_id and toxic, to fit and save a new model first"
    },
    "--branches": {
        "type": int,
        "default": 1,
        "help": "how many paths of each tree are written",
    },
    "--queries": {"required": True, "help": "a table of the embeddings to search for"},
    "--top": {"type": int, "default": 5, "help": "the results per query"},
    "--cosine": {
        "type": float,
        "default": ForestConfig.threshold,
        "help": "the least cosine of a link",
    },
    "--fit": {
        "type": int,
        "metavar": "COMPONENTS",
        "help": "fit and save a new model first",
    },
    "--count-copies": {
        "action": "store_true",
        "help": "let every copy of a vector count in a fit",
    },
    "--percent": {
        "type": int,
        "nargs": 2,
        "default": (80, 100),
        "help": "the window of scores",
    },
    "--tokenizer": {
        "required": True,
        "help": "a vocabulary file of the tokenizers library",
    },
    "--capacity": {"type": int, "default": 4096, "help": "the tokens in a sequence"},
    "--end-id": {"type": int, "required": True, "help": "the id that ends a document"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    input_df = build_session(f"leadloom.llm {args.command}").read.parquet(args.input)
    args.run(input_df, args).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadloom.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[DataFrame, Arguments], DataFrame], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
        subparser.set_defaults(run=handler)

    add_command("quality", _evaluate_quality)
    add_command("redact", _redact)
    add_command("lines", _deduplicate_lines, "--index")
    add_command("near-duplicates", _drop_near_duplicates, "--threshold")
    add_command("passages", _passages, "--min-bytes")
    add_command("repeats", _find_repeats, "--min-bytes")
    add_command("toxicity", _score_toxicity, "--model", "--labels")
    add_command("chats", _format_chats, "--branches")
    add_command("search", _search, "--queries", "--top")
    add_command("near-embeddings", _group_similar_embeddings, "--cosine")
    add_command("whiten", _whiten, "--model", "--fit", "--count-copies")
    add_command(
        "hard-negatives", _mine_hard_negatives, "--queries", "--top", "--percent"
    )
    add_command("encode", _encode, "--tokenizer")
    add_command("decode", _decode, "--tokenizer")
    add_command("pack", _pack, "--tokenizer", "--capacity", "--end-id")
    return parser


def _evaluate_quality(docs: DataFrame, given: Arguments) -> DataFrame:
    """Add quality metrics and rule violations to each document."""
    return evaluate_quality(docs)


def _redact(docs: DataFrame, given: Arguments) -> DataFrame:
    """Replace credentials with a redaction marker."""
    documents = Documents(docs)
    redacted_text = redact_text(F.col("text"), F.col("secrets"))
    return documents.with_text(find_secrets(documents.rows), redacted_text)


def _deduplicate_lines(docs: DataFrame, given: Arguments) -> DataFrame:
    """Drop boilerplate lines shared by many documents."""
    if not given.index:
        return drop_boilerplate_lines(docs)
    index = LineIndex(docs.sparkSession, given.index)
    index.add(docs, given.input, fingerprint(docs))
    return index.drop_lines(docs)


def _drop_near_duplicates(docs: DataFrame, given: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(given.threshold))


def _passages(docs: DataFrame, given: Arguments) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    deduplicated_df = remove_repeats(docs, given.min_bytes)
    return deduplicated_df.selectExpr(
        "doc_id", "make_valid_utf8(string(kept)) AS text", "removed"
    )


def _find_repeats(docs: DataFrame, given: Arguments) -> DataFrame:
    """List every occurrence of every maximal repeat."""
    return repeat_groups(docs, given.min_bytes)


def _score_toxicity(docs: DataFrame, given: Arguments) -> DataFrame:
    """Score each document for toxicity."""
    spark = docs.sparkSession
    if given.labels:
        model = toxicity.fit_toxicity(docs, spark.read.parquet(given.labels))
        toxicity.save_model(spark, model, given.model)
    return toxicity.score_toxicity(docs, toxicity.load_model(spark, given.model))


def _format_chats(messages: DataFrame, given: Arguments) -> DataFrame:
    """Format reply trees, or numbered turns if there is no parent_id column."""
    if "parent_id" not in messages.columns:
        return format_reply_chains(messages)
    return format_reply_trees(messages, branches=given.branches)


def _search(embeddings: DataFrame, given: Arguments) -> DataFrame:
    """Find the top-k input embeddings for each query by quantized inner product."""
    queries = embeddings.sparkSession.read.parquet(given.queries)
    return find_top_inner_products(quantize(queries), quantize(embeddings), given.top)


def _group_similar_embeddings(embeddings: DataFrame, given: Arguments) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return group_similar_embeddings(embeddings, ForestConfig(given.cosine))


def _whiten(embeddings: DataFrame, given: Arguments) -> DataFrame:
    """Whiten embeddings so their components are uncorrelated and have equal variance."""
    spark = embeddings.sparkSession
    vectors = embeddings.selectExpr("vec_id", "embedding AS vector")
    if given.fit is None:
        return WhitenedVectors(vectors, model=load_whitening(spark, given.model)).rows()
    whitened = WhitenedVectors(vectors, given.fit, given.count_copies)
    save_whitening(spark, whitened.model, given.model)
    return whitened.rows()


def _mine_hard_negatives(embeddings: DataFrame, given: Arguments) -> DataFrame:
    """Find each query's top same-label positives and hard negatives that score nearly as high."""
    input_dfs = embeddings.sparkSession.read.parquet(given.queries), embeddings
    quantized_dfs = [
        df.withColumn("vector", quantized("embedding", 256)) for df in input_dfs
    ]
    return mine_hard_negatives(
        *quantized_dfs, MiningConfig(given.top, given.top, *given.percent)
    )


def _encode(docs: DataFrame, given: Arguments) -> DataFrame:
    """Encode text as token ids."""
    return encode_documents(docs, given.tokenizer)


def _decode(encoded: DataFrame, given: Arguments) -> DataFrame:
    """Decode token ids to text."""
    return decode_documents(encoded, given.tokenizer)


def _pack(docs: DataFrame, given: Arguments) -> DataFrame:
    """Pack documents into training sequences."""
    return assemble_sequences(
        pack_documents(docs, given.tokenizer, given.capacity, given.end_id)
    )


if __name__ == "__main__":
    main()
