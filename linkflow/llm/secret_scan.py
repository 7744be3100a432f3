"""Incremental secret scanning of every file version, backed by a ledger of completed scans.

Each text (blob) is identified by its SHA-256, and each rule version by a hash of its definition. A
run scans only the (blob, rule version) pairs missing from the ledger, once each regardless of how
many paths share the blob. It appends the results to the ledger and joins the findings back to all
paths. New commits therefore scan only their new blobs, and only new or changed rules are rerun.

The ledger is a Parquet folder that stores offsets, never the secrets themselves. Each row is
self-contained, so failed or concurrent runs cannot leave it inconsistent.

Offsets are zero-based code point positions with an exclusive end. Null text is treated as empty,
and long text is not truncated. Every row gets the findings for its own text, even if its keys are
null or duplicated. Findings with the same start offset follow rule order. Other columns are ignored.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import bind_once, text_or_empty
from linkflow.operators.joins import null_safe_join
from linkflow.runtime import materialise
from linkflow.sources.filesystem import SharedPath

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports matches whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern is a Java regular expression and must not
    match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Credentials that are recognised by their published formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{6,}+@"),
)

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<long>, findings array<struct<"
    "rule_version: long, start: long, end: long, byte_start: long, byte_end: long>>"
)


def address(text: Column) -> Column:
    """Return the SHA-256 of the text, which is its key in the ledger."""
    return F.unhex(F.sha2(text_or_empty(text), 256))


def _versions_of(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version) for rule in rules)).cast("array<long>")


def _find_matches(rule: Rule) -> Column:
    """Return each match's length, the preceding gap's length, and whether it is reportable."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def measure_matches(matches: Column) -> Column:
        parts = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, rule.group).alias("value"),
            F.slice(F.split(text, rule.pattern), 1, F.size(matches)).alias("gap"),
        ).cast("array<struct<match: string, value: string, gap: string>>")
        sizes = F.transform(
            parts,
            lambda part, index: F.struct(
                F.lit(rule.version).cast("long").alias("rule_version"),
                index.alias("number"),
                F.length(part.gap).alias("gap"),
                F.length(part.match).alias("size"),
                F.octet_length(part.gap).alias("byte_gap"),
                F.octet_length(part.match).alias("byte_size"),
                (F.length(part.value) >= rule.min_length).alias("counts"),
            ),
        )
        return F.when(F.size(matches) > 0, sizes)

    is_pending = F.array_contains("rule_versions", F.lit(rule.version).cast("long"))
    return F.when(
        is_pending, bind_once(F.regexp_extract_all(text, pattern, 0), measure_matches)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rule_versions`` and return ledger rows."""
    matches = F.flatten(
        F.filter(F.array(*map(_find_matches, rules)), lambda x: x.isNotNull())
    )
    df = blobs.select("blob", "rule_versions", F.inline_outer(matches))
    df = df.repartition("blob").distinct()
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    for prefix in ("", "byte_"):
        end = F.sum(F.col(f"{prefix}gap") + F.col(f"{prefix}size")).over(match_window)
        df = df.withColumns(
            {f"{prefix}end": end, f"{prefix}start": end - F.col(f"{prefix}size")}
        )
    finding = F.struct("rule_version", "start", "end", "byte_start", "byte_end")
    return df.groupBy("blob", "rule_versions").agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


class SecretLedger:
    """The scan ledger stored in ``folder``, scoped to ``rules``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = tuple(dict.fromkeys(rules))
        SharedPath(spark, folder).make_folder()

    def entries(self) -> DataFrame:
        """Read the ledger, which has one row per blob per run that scanned it."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def update(self, versions: DataFrame, keys: Sequence[str]) -> None:
        """Scan each ``text`` with the rules not yet run on it and append the results to the ledger.

        ``keys`` identify a file version. Only hashes are shuffled to find the pending blobs; the
        text of each is then read from one representative version.
        """
        texts = versions.select(
            address(F.col("text")).alias("blob"),
            F.xxhash64(*keys).alias("holder"),
            text_or_empty().alias("text"),
        )
        blobs = texts.groupBy("blob").agg(F.min("holder").alias("holder"))
        scanned = self.entries().groupBy("blob")
        scanned = scanned.agg(F.flatten(F.collect_set("rule_versions")).alias("done"))
        rule_versions = _versions_of(self.rules)
        missing = F.coalesce(
            F.array_except(rule_versions, "done"), rule_versions
        ).alias("rule_versions")
        pending = blobs.join(scanned, "blob", "left").select("blob", "holder", missing)
        pending = materialise(pending.where(F.size("rule_versions") > 0))
        if not pending.isEmpty():
            new_entries = _scan_blobs(
                texts.join(pending, ["blob", "holder"]), self.rules
            )
            new_entries.write.mode("append").parquet(self.folder)

    def _findings(self) -> DataFrame:
        """Return one row per finding of the current rules, with the rule's ``rank`` and ``kind``."""
        findings = self.entries().select("blob", F.inline("findings"))
        rank = F.array_position(_versions_of(self.rules), F.col("rule_version")).cast(
            "int"
        )
        kind = F.get(F.lit([rule.kind for rule in self.rules]), rank - 1)
        current = findings.withColumns({"rank": rank, "kind": kind}).where("rank > 0")
        return current.repartition("blob").distinct()

    def scan(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Update the ledger and return each row's keys with its ``findings``, sorted by offset.

        A finding has a ``kind``, a ``start`` and an ``end``.
        """
        self.update(versions, keys)
        ordered = F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end")))
        spans = F.transform(ordered, lambda x: F.struct(x.kind, x.start, x.end))
        schema = "array<struct<kind: string, start: long, end: long>>"
        by_blob = (
            self._findings().groupBy("blob").agg(spans.cast(schema).alias("findings"))
        )
        paths = versions.select(
            F.struct(*keys).alias("keys"), address(F.col("text")).alias("blob")
        )
        findings = F.coalesce("findings", F.array().cast(schema)).alias("findings")
        return null_safe_join(paths, by_blob, ["blob"]).select("keys.*", findings)

    def redact(
        self, versions: DataFrame, keys: Sequence[str], mask: str = REDACTED
    ) -> DataFrame:
        """Update the ledger and return all rows and columns with the secrets in ``text`` masked.

        Overlapping or adjacent findings share one mask. Text without findings is unchanged.
        """
        self.update(versions, keys)
        blob_window = Window.partitionBy("blob").orderBy("start", "rank")
        prev_max_end = F.max("byte_end").over(
            blob_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = F.col("covered").isNull() | (
            F.col("byte_start") > F.col("covered")
        )
        gap_start = F.coalesce("covered", F.lit(0))
        gap = F.struct(
            gap_start.alias("after"), (F.col("byte_start") - gap_start).alias("size")
        )
        ranges = (
            self._findings()
            .withColumn("covered", prev_max_end)
            .groupBy("blob")
            .agg(
                F.array_sort(F.collect_list(F.when(is_new_span, gap))).alias("kept"),
                F.max("byte_end").alias("rest"),
            )
        )
        ranges = materialise(ranges)

        def apply_mask(raw: Column) -> Column:
            retained = F.transform(
                ranges.kept, lambda x: F.substr(raw, x.after + 1, x.size)
            )
            segments = F.array_append(retained, F.substr(raw, ranges.rest + 1))
            return F.array_join(segments.cast("array<string>"), mask)

        text = versions["text"].cast("string")
        redacted = F.when(ranges.blob.isNull(), text).otherwise(
            bind_once(text.cast("binary"), apply_mask)
        )
        columns = [
            redacted.alias(name) if name == "text" else versions[f"`{name}`"]
            for name in versions.columns
        ]
        return versions.join(ranges, address(text) == ranges.blob, "left").select(
            *columns
        )
