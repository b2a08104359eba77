"""Incremental secret scanning over every version of every path, with a ledger to avoid rescans.

Each version's text is a blob, content-addressed by its SHA-256. The ledger records which rule versions have
been applied to each blob and their findings. It stores positions, never the secrets themselves.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.llm.arrays import (
    flatten_list_array,
    offsets_to_parent_indices,
    iter_text_slices,
    sanitize_text,
)
from stargauge.llm.rows import with_join_hint, fits_broadcast, packed, unpack_rows
from stargauge.sources.storage import Scratch, materialize
from stargauge.sources.versioned import VersionedFolder

_LEDGER_SCHEMA = "blob binary, rules array<long>, findings array<struct<start: long, end: long, rule: long>>"
_IS_PENDING = "size(rules) > 0"

# Estimated sizes of a blob hash, a finding and a rule version in a join's hash table.
_ADDRESS_BYTES = 64
_FINDING_BYTES = 64
_VERSION_BYTES = 8


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets.

    Reports the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length``
    characters. The pattern must be valid in both RE2, which prefilters the texts, and Python, which
    locates the matches. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so any change produces a new version."""
        return xxhash.xxh3_64_intdigest(repr(astuple(self)).encode()) >> 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "service",
        r"\b(gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_\w{16,})",
    ),
    SecretRule("bearer", r"\bBearer +[\w.~+/-]{20,}=*"),
    SecretRule("url", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A ledger of completed scans, stored at ``location``. Updates are visible only once fully written.

    Texts are scanned in full regardless of length, and null is treated as the empty blob. Identical texts
    share one scan across all paths. Empty inputs add no entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self._entries = VersionedFolder(spark, location, _LEDGER_SCHEMA)
        self._rules = {rule.version: rule for rule in rules}

    def scan(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Scan incrementally and return each row's ``path_cols``, ``blob`` and ``findings``.

        Findings are ``(kind, start, end)``, sorted by start and then by rule order. Rows with null or
        duplicate paths are preserved, and other columns are ignored.
        """
        row_hashes = self._update(df, path_cols, text_col)
        joined = row_hashes.join(self._findings(), "blob", "left")
        findings = F.coalesce("findings", F.array())
        return unpack_rows(
            joined, {"blob": F.lower(F.hex("blob")), "findings": findings}
        )

    def redact(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
        mask: str = "[REDACTED]",
        length_col: str | None = None,
    ) -> DataFrame:
        """Scan incrementally and return all rows and columns with each finding replaced by ``mask``.

        Overlapping findings are merged into one mask, and ``length_col`` is set to the new character count.
        Rows without findings, including those with null text, are unchanged.
        """

        @F.arrow_udf("string")
        def mask_findings(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [spans and _mask_spans(text, spans, mask) for text, spans in pairs],
                pa.string(),
            )

        with Scratch(df.sparkSession):
            self._update(df, path_cols, text_col)
        findings = self._findings()
        n_findings = findings.agg(F.sum(F.size("findings"))).first()[0] or 0
        findings = with_join_hint(findings, n_findings, _ADDRESS_BYTES + _FINDING_BYTES)
        joined = packed(df, blob=_content_hash(text_col)).join(findings, "blob", "left")
        text = F.col("row")[text_col]
        text_to_redact = F.when(F.isnotnull("findings"), sanitize_text(text))
        joined = joined.withColumn("masked", mask_findings(text_to_redact, "findings"))
        row = F.col("row").withField(text_col, F.coalesce("masked", text))
        if length_col:
            row = row.withField(
                length_col, F.coalesce(F.length("masked"), F.col("row")[length_col])
            )
        return unpack_rows(joined.select(row.alias("row")))

    def scanned_pairs(self) -> int:
        """Return the total number of (blob, rule version) pairs scanned."""
        return self._entries.history().agg(F.sum(F.size("rules"))).first()[0] or 0

    def _update(
        self, df: DataFrame, path_cols: Sequence[str], text_col: str
    ) -> DataFrame:
        """Scan each blob at one path with its pending rules, and return each row's blob and path hashes."""
        keys = [
            _content_hash(text_col).alias("blob"),
            F.xxhash64(*path_cols).alias("path"),
        ]
        row_hashes = materialize(df.select(F.struct(*path_cols).alias("row"), *keys))
        applied_rules = (
            self._entries.history()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(self._versions(), F.coalesce("seen", F.array()))
        blobs = row_hashes.groupBy("blob").agg(
            F.min("path").alias("path"), F.count("*").alias("n_paths")
        )
        with Scratch(df.sparkSession):
            blobs = materialize(
                blobs.join(applied_rules, "blob", "left")
                .withColumn("rules", pending_rules)
                .drop("seen")
            )
            if not blobs.where(_IS_PENDING).isEmpty():
                pending_texts = self._due(
                    df.select(*keys, sanitize_text(text_col).alias("text")), blobs
                )
                self._entries.publish(
                    _scanned(pending_texts, self._rules).dropDuplicates(["blob"])
                )
        return row_hashes

    def _due(self, texts: DataFrame, blobs: DataFrame) -> DataFrame:
        """Return each pending ``blob`` with its ``text`` and the ``rules`` not yet applied to it.

        A small incremental update has few pending blobs, so texts are joined directly to those. On the first
        scan or after a rule change, most texts need the same rules, so only the exceptions are broadcast:
        blobs with different pending rules or multiple paths. Texts are shuffled only if neither set is
        small enough to broadcast.
        """
        row_bytes = _ADDRESS_BYTES + _VERSION_BYTES * len(self._rules)
        most_common_rules = (
            blobs.where(_IS_PENDING)
            .groupBy("rules")
            .count()
            .orderBy(F.desc("count"))
            .first()
            .rules
        )
        most_common_rules = F.lit(most_common_rules).cast("array<long>")
        is_exception = (F.col("n_paths") > 1) | (F.col("rules") != most_common_rules)
        n_pending, n_exceptions = blobs.agg(
            F.count_if(F.expr(_IS_PENDING)), F.count_if(is_exception)
        ).first()
        if n_exceptions < n_pending and fits_broadcast(n_exceptions, row_bytes):
            exceptions = blobs.where(is_exception).select(
                "blob", F.col("path").alias("chosen"), "rules"
            )
            joined = texts.join(F.broadcast(exceptions), "blob", "left")
            joined = joined.where(
                f"chosen IS NULL OR (chosen = path AND {_IS_PENDING})"
            )
            return joined.select(
                "blob", "text", F.coalesce("rules", most_common_rules).alias("rules")
            )
        pending = with_join_hint(blobs.where(_IS_PENDING), n_pending, row_bytes)
        return texts.join(pending, ["blob", "path"]).select("blob", "text", "rules")

    def _findings(self) -> DataFrame:
        """Return the sorted findings of each blob that matches any of the current rules."""
        kinds = F.lit([rule.kind for rule in self._rules.values()])

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span.rule)
            return F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        return materialize(
            self._entries.history()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule", F.array_position(self._versions(), F.col("rule")).cast("int")
            )
            .where("rule > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_spans, to_finding).alias("findings"))
        )

    def _versions(self) -> Column:
        return F.lit(list(self._rules)).cast("array<long>")


def _content_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text_col), 256))


def _scanned(texts: DataFrame, rules: dict[int, SecretRule]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            findings = [[] for _ in range(len(batch))]
            offsets, pending_versions = flatten_list_array(batch["rules"])
            for version, rule in rules.items():
                pending_rows = offsets_to_parent_indices(offsets)[
                    pending_versions == version
                ]
                for row in pending_rows[
                    np.asarray(
                        pc.match_substring_regex(
                            batch["text"].take(pending_rows), rule.pattern
                        )
                    )
                ]:
                    findings[row] += [
                        (*span, version)
                        for span in rule.spans(batch["text"][row].as_py())
                    ]
            yield pa.record_batch(
                [batch["blob"], batch["rules"], findings], schema=schema
            )

    return texts.mapInArrow(scan_batches, _LEDGER_SCHEMA)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], mask]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
