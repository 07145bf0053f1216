"""From raw documents to training sequences, in five stages that are stored one after the other.

Each stage takes (spark, docs, tables_dir) and works on all that its
predecessor kept. All but the last return documents with unchanged columns:

1. Documents without letters, or in a language that no labelled document has, go.
2. Of texts that are equal but for white space, one stays.
3. Of near duplicates (sets of five-word shingles that share 80% or more), one stays.
4. Documents with ten words in a row from a benchmark item go.
5. What is left is packed into sequences of at most 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.llm import decontaminate, exact_dedup, language_id, near_duplicates, packing
from playlake.llm.common import stored
from playlake.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.drop_undetermined(docs, language_id.fit_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def as_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", as_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
