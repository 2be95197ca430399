"""Run the corpus operators with production settings on a directory of ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2, size

from clinlake.llm.capture_index import build_index
from clinlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from clinlake.llm.expressions import text_or_empty
from clinlake.llm.mixing import plan_mix, repeating_weights
from clinlake.llm.packing import (
    build_sequences,
    pack,
    materialize_tokens,
    training_costs,
)
from clinlake.llm.passage_dedup import remove_duplicate_passages
from clinlake.llm.pii.boosting import fit_detector
from clinlake.llm.pii.candidates import STRICT_GENERATORS
from clinlake.llm.pii.detector import detect_pii, format_spans
from clinlake.llm.pii.examples import generate_synthetic_examples
from clinlake.llm.quality import fit_quality, score_quality
from clinlake.llm.selection import ROW_KEY
from clinlake.llm.simhash import find_near_duplicates
from clinlake.llm.tokens import Tokenizer
from clinlake.llm.toxicity import fit_and_score
from clinlake.llm.training import in_fold
from clinlake.llm.warc import read_archives, write_archives
from clinlake.sinks.scratch import new_scratch_path

SQL_FOLDER = Path(__file__).parent / "sql"

QUALITY_TEST_FOLD = {"folds": 3, "fold": 1}
TOXICITY_TEST_FOLD = {"folds": 5, "fold": 0}
NEAR_DUPLICATE_SETTINGS = {"shingle_words": 4, "max_distance": 4}
MIX_SETTINGS = {"weights": repeating_weights(3, 1, 2), "scale": 1.5, "max_copies": 2}
SEQUENCE_COSTS = training_costs([512, 1024, 2048, 4096, 8192])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def longest_first() -> Column:
    """Rank longer texts first: among duplicates that differ only in whitespace, they preserve the most formatting."""
    return -length(text_or_empty())


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    checksum = sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    docs = read_table(spark, sf_dir, "documents")
    return find_exact_duplicates(
        docs, normalise=remove_whitespace, rank=longest_first(), carry=[checksum]
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), **NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop(ROW_KEY)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, sf_dir, "documents"), **MIX_SETTINGS).drop(
        ROW_KEY
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and bad lines, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(**QUALITY_TEST_FOLD)
    model = fit_quality(docs, read_training_labels(spark, sf_dir, "quality", held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "bad_lines"
    )


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_training_labels(spark, data_dir, "toxic", in_fold(**TOXICITY_TEST_FOLD))


def compression_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(**TOXICITY_TEST_FOLD)
    )
    scored = fit_and_score(
        docs, read_toxicity_labels(spark, sf_dir), carry=["doc_id", "held_out"]
    )
    return scored.select("row.*", "score", "predicted")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the strict matches."""
    detections = detect_pii(
        read_table(spark, sf_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *[count_strict_spans(generator.kind) for generator in STRICT_GENERATORS],
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report their positions in each document."""
    return remove_duplicate_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the records of the merged index."""
    archives = write_archives(
        read_table(spark, sf_dir, "pages"), new_scratch_path(spark, "warc")
    )
    index = build_index(read_archives(archives, payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "capture_rank")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    tokenizer = Tokenizer(vocabulary)
    key = col(ROW_KEY)
    encoded = materialize_tokens(docs, tokenizer.ids(col("text")))
    placements = pack(encoded, col("length"), SEQUENCE_COSTS, key=key)
    return build_sequences(
        encoded, placements, col("ids"), padding_id=tokenizer.end_of_text, key=key
    )


def best_fit_packing(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack document tokens into padded training sequences of 512 to 8,192 tokens, with each document's position."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary)
