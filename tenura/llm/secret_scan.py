"""Incremental secret scanning across all document versions, using only Spark SQL.

Texts are content-addressed by SHA-256 (the `blob` column). The store records the rule versions run on each blob and
their findings. A scan processes only missing (blob, rule) pairs: new texts, and new or changed rules on known texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.llm.expressions import let, null_to_empty, prefix_scan
from tenura.operators.joins import salted_join
from tenura.operators.relations import unique_column_name
from tenura.storage.files import FileSystem
from tenura.storage.scratch import materialize

FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int, match_start: int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS_TYPE}"
BLOCK_CHARS = 256


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that detects one kind of secret using leftmost, non-overlapping matches.

    Capture group `group` holds the secret and must end where the match ends. Secrets shorter than `min_chars` are
    dropped. Increment `version` whenever the rule changes so that the store rescans known blobs.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def findings(self, text: Column) -> Column:
        """Find secret spans. Spark does not return match offsets, so they are summed from match and gap lengths."""
        pattern = F.lit(self.pattern)

        def build_finding(end: Column, capture: Column) -> Column:
            span = F.struct(
                F.lit(self.key).alias("rule"),
                (end - F.length(capture["secret"])).alias("start"),
                end.alias("end"),
                (end - F.length(capture["match"])).alias("match_start"),
            )
            return F.when(F.length(capture["secret"]) >= self.min_chars, span)

        gaps = F.split(text, self.pattern)
        matches = F.regexp_extract_all(text, pattern, 0)
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = F.regexp_extract_all(text, pattern, self.group)
        captures = F.zip_with(
            matches,
            secrets,
            lambda match, secret: F.struct(
                match.alias("match"), secret.alias("secret")
            ),
        )
        spans = F.array_compact(F.zip_with(end_offsets, captures, build_finding))
        return F.when(text.rlike(self.pattern), spans)


# Generic secret patterns, followed by publicly documented token formats.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
        version=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule(
        "service_token",
        r"gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, version=2),
)


class SecretScanStore:
    """Parquet-backed store of scan results. It holds content hashes and offsets, never secret values.

    Rows are self-contained and duplicates are ignored, so an interrupted scan is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give one rule at least, and one per kind.")
        self.spark = spark
        self.path = path
        self.rules = rules

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the `rules` that ran and their `findings`."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def with_secrets(
        self,
        documents: DataFrame,
        salt_cols: Sequence[str] = ("doc_id",),
        output: str = "secrets",
    ) -> DataFrame:
        """Scan the documents incrementally and add each row's secrets as column `output`.

        The column is an array of (kind, start, end, match_start) in code points, end exclusive, ordered by start and
        then rule. `start` is the offset of the secret; `match_start` includes any prefix, such as `token = `. The array
        is empty for clean, empty or null text. All rows are returned, including duplicates. `salt_cols` distinguish
        rows with the same text, such as path and revision; they are only used to salt the join and may be null.
        """
        self._scan(documents)
        hash_col = unique_column_name("_blob", documents)
        hashed = documents.drop(output).withColumn(hash_col, _content_hash())
        joined = salted_join(
            hashed, self._secrets().toDF(hash_col, output), [hash_col], salt_cols
        )
        return joined.drop(hash_col).withColumn(output, F.coalesce(output, F.array()))

    def _rule_keys(self) -> Column:
        return F.lit([rule.key for rule in self.rules])

    def _scan(self, documents: DataFrame) -> None:
        # Map-side deduplication means a heavily duplicated text is shuffled only once per task.
        blobs = documents.select(
            _content_hash().alias("blob"), null_to_empty("text").alias("text")
        ).dropDuplicates(["blob"])
        if FileSystem(self.spark, self.path).exists(self.path):
            unscanned = self._unseen(blobs.select("blob"))
            # When few blobs need scanning, Spark applies the semi-join before shuffling any text.
            pending = blobs.join(unscanned, "blob", "left_semi").join(unscanned, "blob")
        else:
            pending = blobs.withColumn("rules", self._rule_keys())
        by_rule = (
            F.when(F.array_contains("rules", rule.key), rule.findings(F.col("text")))
            for rule in self.rules
        )
        findings = F.flatten(F.array_compact(F.array(*by_rule))).cast(FINDINGS_TYPE)
        pending.select("blob", "rules", findings.alias("findings")).write.mode(
            "append"
        ).parquet(self.path)

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.array_except(self._rule_keys(), F.coalesce("seen", F.array()))
        unscanned = blobs.join(scanned, "blob", "left").select(
            "blob", missing_rules.alias("rules")
        )
        return materialize(unscanned.filter(F.size("rules") > 0), "unseen")

    def _secrets(self) -> DataFrame:
        """Return the secret spans for each blob that has findings from the current rule versions."""
        rank = F.array_position(self._rule_keys(), F.col("rule")).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), rank)
        # Entries written with the older schema have no match_start.
        match_start = F.coalesce("match_start", "start").alias("match_start")
        span = F.struct(kind.alias("kind"), "start", "end", match_start).alias("span")
        spans = F.sort_array(F.collect_set(F.struct("start", rank, span)))
        findings = self.entries().select("blob", F.inline("findings")).filter(rank > 0)
        return findings.groupBy("blob").agg(spans["span"].alias("secrets"))


def redact(text: Column, secrets: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace secrets with `placeholder`, merging overlapping spans. Text without secrets is returned unchanged."""

    # Spark locates a code point by scanning from the start of the string, so take substrings from short blocks.
    def extract_clean_segments(blocks: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.when(
                end >= start, block_text.substr(start % BLOCK_CHARS + 1, end - start)
            )

        starts = F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0)
        return F.zip_with(
            starts,
            F.array_append(secrets["start"], F.size(blocks) * BLOCK_CHARS),
            extract_segment,
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    redacted = F.array_join(let(text_blocks, extract_clean_segments), placeholder)
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def _content_hash() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))
