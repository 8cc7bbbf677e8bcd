"""Incremental secret scanning using only DataFrame operations.

Each document version is content-addressed by the SHA-256 of its text (`blob`). A ledger records
which rule versions have scanned each blob and what they found, so later scans run only new rules
on known texts and all rules on new ones. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    join_as_struct,
    temp_column_name,
    store,
)
from comanda.session import session_settings
from comanda.storage.files import SharedPath
from comanda.storage.scratch import ScratchSpace

MASK = "[REDACTED]"

# A Bloom filter of pending blobs avoids shuffling already scanned texts. Its maximum size in 64-bit
# words must be a power of two. Above MAX_BLOBS_PER_WORD, most texts would be false positives.
BLOOM_FILTER_WORDS = 1 << 20
MAX_BLOBS_PER_WORD = 32

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, secret_start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    Capture group `group` contains the secret and must end where the match ends. Secrets shorter
    than `min_length` are ignored. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats for private keys, JWTs, credentials in URLs and headers, and API keys.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[\w.%+-]{1,128}+:([\w.%+!$&*=~-]{3,128}+)(?=@)", group=1
    ),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}+=*)", group=1),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[\w-]{35,}"),
)


class SecretLedger:
    """An append-only Parquet dataset with one row per blob scan.

    Rule versions and their findings are stored in the same row, so an interrupted scan never
    marks a blob as scanned without its findings. Duplicate rows are harmless.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = folder
        self.rules = tuple(dict.fromkeys(rules))
        SharedPath(spark, folder).make_folder()

    def read(self) -> DataFrame:
        """Read all ledger rows."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def update(self, docs: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        texts_df = docs.select(
            _blob_hash().alias("blob"), _text_or_empty().alias("text")
        )
        with ScratchSpace(self.spark) as scratch:
            pending_df = store(self._unseen(texts_df.select("blob")), scratch)
            n_blobs, n_pairs = pending_df.agg(
                F.count("*"), F.sum(F.size("rule_versions"))
            ).first()
            if not n_blobs:
                return 0
            has_prior_scans = SharedPath(self.spark, self.folder).has_children()
            if has_prior_scans and n_blobs <= MAX_BLOBS_PER_WORD * BLOOM_FILTER_WORDS:
                texts_df = apply_bloom_filter(texts_df, pending_df)
            scans_df = _scan_blobs(
                texts_df.dropDuplicates(["blob"]).join(pending_df, "blob"), self.rules
            )
            with session_settings(self.spark, SHUFFLE_CLEANUP_CONF):
                scans_df.write.mode("append").parquet(self.folder)
        return n_pairs

    def find(self, docs: DataFrame, output_col: str = "secrets") -> DataFrame:
        """Update the ledger and add each row's findings for the current rules as `output_col`.

        `docs` must have a `text` column and may have location columns, such as a path and a
        commit. Each finding has a `kind` and the code point offsets `start`, `secret_start` and
        `end` (exclusive). Findings are ordered by start, then by rule. All rows are preserved,
        including duplicates, and null text is treated as empty.
        """
        self.update(docs)
        struct_col = temp_column_name()
        joined_df = join_as_struct(
            docs, struct_col, store(self._findings()), {"blob": _blob_hash()}
        )
        return joined_df.withColumn(
            output_col, F.coalesce(F.col(struct_col)["secrets"], F.array())
        ).drop(struct_col)

    def redact(self, docs: DataFrame, mask: str = MASK) -> DataFrame:
        """Replace each secret in `text` with `mask`, merging overlapping or adjacent secrets.

        Texts without findings (including nulls) and all other columns are unchanged.
        """
        secrets_col = temp_column_name()
        masked = F.when(
            F.size(secrets_col) > 0,
            _mask_secrets(F.col("text"), F.col(secrets_col), mask),
        )
        findings_df = self.find(docs, secrets_col)
        return findings_df.withColumn("text", masked.otherwise(F.col("text"))).drop(
            secrets_col
        )

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules]).cast("array<string>")

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        scanned_df = (
            self.read()
            .groupBy("blob")
            .agg(F.collect_set("rule_versions").alias("seen"))
        )
        missing = F.array_except(
            self._rule_versions(), F.coalesce(F.flatten("seen"), F.array())
        )
        return (
            blobs_df.distinct()
            .join(scanned_df, "blob", "left")
            .select("blob", missing.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

    def _findings(self) -> DataFrame:
        """Return the `secrets` array for each blob with findings under the current rules."""
        rule_no = F.array_position(self._rule_versions(), F.col("rule_version"))
        kind = F.regexp_extract("rule_version", "(.*)@", 1).alias("kind")
        finding = F.struct(kind, "start", "secret_start", "end").alias("finding")
        ordered = F.sort_array(
            F.collect_set(F.struct("start", rule_no.alias("rule_no"), finding))
        )
        current_df = (
            self.read().select("blob", F.inline("findings")).filter(rule_no > 0)
        )
        return current_df.groupBy("blob").agg(ordered["finding"].alias("secrets"))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose `blob` is in `keys_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter in which each key sets three bits in one word. The broadcast has
    at most `words` (index, bitmask) pairs, regardless of the number of keys.
    """
    index_col = temp_column_name()
    bits_col = temp_column_name()
    word_index = F.shiftright(F.xxhash64("blob"), 18).bitwiseAND(words - 1)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64(blob), {shift}) & 63))"
        for shift in (0, 6, 12)
    ]
    bits = F.expr(" | ".join(bit_exprs))
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bits).alias(bits_col)
    )
    might_contain = (word_index == F.col(index_col)) & (
        bits.bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return df.join(F.broadcast(bloom_df), might_contain).drop(index_col, bits_col)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(_text_or_empty(), 256))


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with its pending `rule_versions` and return ledger rows.

    Spark does not report match offsets, so they are derived from a running sum of match and gap
    lengths. Each window partition holds matches from one text, so no extra shuffle is needed.
    """
    matches = F.flatten(
        F.array_compact(F.array(*[_match_lengths(rule) for rule in rules]))
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    end = F.col("end")
    finding = F.struct(
        "rule_version",
        (end - F.col("length")).alias("start"),
        (end - F.col("secret_length")).alias("secret_start"),
        end,
    )
    return (
        blobs_df.select("blob", "rule_versions", F.inline_outer(matches))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("long_enough"), finding)).alias("findings"))
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the length of each match of `rule` and of the gap before it.

    The result is null if there are no matches or the rule is not pending for the blob.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def compute_lengths(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("place"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["secret"]).alias("secret_length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & F.regexp_like(text, pattern),
        F.transform(segments, compute_lengths),
    )


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Join the substrings between secrets with `mask`, in time linear in the text length.

    With starts and ends sorted independently, no secret covers the gap from an end to the next
    start. UTF-32 is fixed-width, so offsets can be looked up in constant time. Decoding strips a
    leading byte-order mark, so one is prepended to each substring.
    """
    ends = F.array_prepend(F.sort_array(secrets["end"]), 0)
    starts = F.array_append(F.sort_array(secrets["secret_start"]), F.length(text))
    gaps = F.filter(
        F.arrays_zip(ends.alias("low"), starts.alias("high")),
        lambda gap, i: (gap["low"] < gap["high"]) | (i == 0) | (i == F.size(secrets)),
    )

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            start = gap["low"].cast("int")
            end = gap["high"].cast("int")
            gap_bytes = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32"
            )

        return F.transform(gaps, decode_gap)

    return F.array_join(
        F.transform(F.array(F.encode(text, "UTF-32")), extract_gaps)[0], mask
    )
