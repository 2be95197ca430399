"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the
input schema. Handling of nulls, empty texts and duplicate rows is defined by the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm import queries
from clinlake.llm.exact_dedup import drop_exact_duplicates, remove_whitespace
from clinlake.llm.mixing import apply_mix, plan_mix
from clinlake.llm.simhash import drop_near_duplicates
from clinlake.llm.toxicity import fit_and_score
from clinlake.sinks.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labels in ``sf_dir``. Texts with no words are kept."""
    return (
        fit_and_score(docs, queries.read_toxicity_labels(spark, sf_dir))
        .filter("predicted = 0")
        .select("row.*")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null and blank texts collapse to one row."""
    return drop_exact_duplicates(
        docs, normalise=remove_whitespace, rank=queries.longest_first()
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_SETTINGS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the source weights. Texts with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, **queries.MIX_SETTINGS))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mix", source_mix),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
