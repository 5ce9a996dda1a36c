"""Predefined corpus queries. Each takes a SparkSession and a data directory and runs one operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.decontamination import find_contamination
from tenura.llm.expressions import hex_digits
from tenura.llm.html_text import with_main_text
from tenura.llm.language import train_language_model, with_language
from tenura.llm.packing import PackingConfig, tokenize_and_split, with_placement
from tenura.llm.secret_scan import DEFAULT_RULES, SecretScanStore
from tenura.llm.simhash import near_duplicate_groups
from tenura.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tenura.llm.token_counts import length_histogram, length_profile
from tenura.llm.tokenizer import Tokenizer
from tenura.llm.toxicity import (
    calibrate_thresholds,
    train_toxicity_model,
    get_valid_labels,
    with_toxic_flag,
    with_toxicity,
)
from tenura.sources.parquet import read_table
from tenura.storage.scratch import materialize, scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
GENERIC_SECRET_KINDS = ("assign", "access", "hex")
TOXICITY_THRESHOLD = 0.7


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark passage found in a document, with its position and edit distance."""
    return find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans for each document, plus counts and a digest of the spans of generic kinds.

    A generic span covers the full match, so the span of an assignment starts at the variable name.
    """

    def to_report_span(span: Column) -> Column:
        kind = span["kind"]
        start = F.when(kind.isin(*GENERIC_SECRET_KINDS), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(F.lit([rule.kind for rule in DEFAULT_RULES]), kind)
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            kind.alias("kind"),
            span["end"].alias("end"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    store = SecretScanStore(spark, scratch_folder(spark, "ledger"))
    scanned = store.with_secrets(read_table(spark, data_dir, DOCUMENTS))
    return scanned.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_report_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in GENERIC_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding one fifth of the documents out of training."""
    documents = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", _fold(5) == 0
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, the quantile and the tokens retained at that context limit."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return length_profile(
        length_histogram(documents, Tokenizer.from_file(TOKENIZER_FILE))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding one third of the documents out of training.

    `predicted` uses a global threshold, and `flagged` uses the threshold calibrated for the document's language.
    """
    documents = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = _fold(3) == 1
    labels = read_table(spark, data_dir, LABELS).filter(~is_held_out)
    model = train_toxicity_model(documents, labels)
    scores = materialize(
        with_toxicity(documents, model).select("doc_id", "lang", "score"), "toxicity"
    )
    thresholds = calibrate_thresholds(
        scores.join(get_valid_labels(labels), "doc_id"), TOXICITY_THRESHOLD
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return with_toxic_flag(scores, thresholds, TOXICITY_THRESHOLD).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece when packed into 4,096-token sequences."""
    return packing_manifest(read_table(spark, data_dir, DOCUMENTS))


def packing_manifest(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each document piece with its placement and token id checksum. Include `ids` if `with_ids` is set."""
    pieces = tokenize_and_split(
        documents,
        Tokenizer.from_file(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return with_placement(
        pieces if with_ids else pieces.drop("ids"), PackingConfig(SEQUENCE_TOKENS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = with_main_text(read_table(spark, data_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
