"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.decontamination import drop_contaminated
from tenura.llm.language import drop_unidentified, train_language_model
from tenura.llm.queries import packing_manifest
from tenura.llm.secret_scan import SecretScanStore, redact
from tenura.llm.simhash import SimHash, drop_near_duplicates
from tenura.llm.tables import BENCHMARK, DOCUMENTS
from tenura.operators.relations import unique_column_name
from tenura.sources.parquet import read_table
from tenura.storage.scratch import releasing_intermediates, scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop documents whose language cannot be identified.

    A document is dropped if its text is null, has no letters, or no single language accounts for half of it.
    Filtering depends only on the text, so a null `lang` does not drop a row and duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Other rows are kept, including null texts and duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` on the affected rows. No rows are dropped."""
    secrets_col = unique_column_name("_secrets", docs)
    scanned = SecretScanStore(spark, scratch_folder(spark, "ledger")).with_secrets(
        docs, output=secrets_col
    )
    n_chars = F.when(F.size(secrets_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    redacted = scanned.withColumn("text", redact(F.col("text"), F.col(secrets_col)))
    return redacted.withColumn("n_chars", n_chars).drop(secrets_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per chunk with its token `ids` and position.

    A null or blank text yields only the end-of-document token. Duplicate rows and rows with null ids each get their
    own position. Use `packing.assemble_sequences` to convert the result to one row per sequence.
    """
    return packing_manifest(docs, with_ids=True)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage and reading it back."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with releasing_intermediates():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
