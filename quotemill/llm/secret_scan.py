"""Incremental secret scanning across all file versions, scanning each distinct text only once.

Texts are content-addressed by SHA-256 as *blobs*. A ledger records which rule versions have been
applied to each blob, along with their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, then joins the ledger back to all input rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.llm.batches import Batches, map_batches, split_batches_by_size
from quotemill.llm.documents import CorpusLookup, store, text_or_empty
from quotemill.operators.joins import get_shuffle_partitions


class Rule(NamedTuple):
    """A detection rule: report ``group`` of each ``pattern`` match if it meets ``min_length``.

    Matches are leftmost-first and non-overlapping. Character classes and case folding are ASCII
    only. With ``whole_match``, a finding spans the entire match, e.g. both a key and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier derived from the rule's fields, so editing the rule triggers a rescan."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each finding, in code points."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!----))*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[\w+/=]{20,})*)",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
)

# Reports span the whole assignment, including its name, whereas redaction masks only the value.
REPORT_RULES = tuple(
    rule._replace(whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES
)

_FINDINGS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING, rule: STRING>>"
_LEDGER_SCHEMA = f"blob BINARY, rules ARRAY<STRING>, findings {_FINDINGS_TYPE}"

_CHUNK_CHARS = 256


class SecretLedger:
    """Scan history, stored as Parquet files in ``folder``. Secret values are never stored.

    The ledger is append-only and each entry is valid on its own, so interrupted or repeated scans
    are safe: the next scan fills in missing entries, and duplicates are removed on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return ``(blob, rules, findings)``: the rule versions run on a blob and their results."""
        if not filesystem.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            filesystem.escape_glob(self.folder)
        )

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return ``(row, findings)`` for each row of ``versions``.

        ``versions`` must have a ``text`` column. Other columns, such as a path and a revision, are
        passed through in the ``row`` struct. Findings are ``(start, end, kind)`` in code points,
        sorted by start and then by rule order. Null or empty texts have no findings. Duplicate
        rows each get their findings, and empty input produces empty output.
        """
        blob = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
        blob_counts = store(versions.groupBy(blob).agg(F.count("*").alias("n_rows")))
        self._record_unseen(blob_counts, versions.select(blob, text_or_empty()))

        active_findings = F.filter(
            "findings", lambda finding: finding["rule"].isin(*self.rules)
        )
        findings_df = self.entries().select("blob", active_findings.alias("findings"))
        findings_df = (
            findings_df.filter(F.size("findings") > 0)
            .groupBy("blob")
            .agg(_collect_distinct_elements("findings"))
        )
        flagged_df = findings_df.join(blob_counts, "blob").withColumn(
            "findings", self._in_order("findings")
        )
        rows = versions.select(blob, F.struct("*").alias("row"))
        joined = CorpusLookup(flagged_df, "blob", weight="n_rows").join(rows, "left")
        return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))

    def redact(self, docs: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
        """Return ``docs`` with every :meth:`scan` finding replaced by ``placeholder``.

        All rows and columns are kept. Adjacent or overlapping findings share one placeholder. For
        redacted texts, ``n_chars`` is updated if the column exists, and invalid UTF-8 bytes become
        U+FFFD. All other texts, including nulls, are unchanged.
        """
        has_findings = F.size("findings") > 0
        redacted_text = _redact_findings(
            F.make_valid_utf8("row.text"), F.col("findings"), placeholder
        )
        row = F.col("row").withField("text", F.col("covered"))
        if "n_chars" in docs.columns:
            n_chars = F.length("covered").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", n_chars)
        scanned = self.scan(docs).withColumn(
            "covered", F.when(has_findings, redacted_text)
        )
        redacted_row = F.when(has_findings, row).otherwise(F.col("row"))
        return scanned.select(F.inline(F.array(redacted_row)))

    def _record_unseen(self, blobs: DataFrame, texts: DataFrame) -> None:
        """Scan each distinct blob with the rule versions not yet applied and append the results."""
        applied_df = (
            self.entries().groupBy("blob").agg(_collect_distinct_elements("rules"))
        )
        missing_rules = F.array_except(
            F.lit(list(self.rules)), F.coalesce("rules", F.array())
        )
        missing_df = blobs.join(applied_df, "blob", "left").select(
            "blob", missing_rules.alias("rules")
        )
        pending = CorpusLookup(missing_df.filter(F.size("rules") > 0), "blob")
        if not pending.n_rows:
            return
        if pending.is_small:
            # For a small increment, semi-join first so that only the pending texts are shuffled.
            texts = pending.join(texts, "semi")
        to_scan_df = texts.dropDuplicates(["blob"]).join(
            pending.table.repartition(get_shuffle_partitions(texts), "blob"), "blob"
        )
        _apply_rules(to_scan_df, self.rules).write.mode("append").parquet(self.folder)

    def _in_order(self, findings_col: str) -> Column:
        def add_sort_key(finding: Column) -> Column:
            rank = F.array_position(F.lit(list(self.rules)), finding["rule"])
            return F.struct(
                finding["start"], rank, finding.dropFields("rule").alias("finding")
            )

        return F.sort_array(F.transform(findings_col, add_sort_key))["finding"]


def _redact_findings(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace ``findings`` in ``text`` with ``placeholder``, in time linear in both inputs.

    With starts and ends sorted independently, an unredacted gap occurs exactly where a start
    exceeds the preceding end. Spark locates a code point by scanning from the beginning of the
    string, so gaps are extracted from short chunks rather than from the whole text.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(findings["start"], F.length(text))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        ),
        lambda gap, i: (gap["end"] > gap["start"]) | (i == 0) | (i == F.size(findings)),
    )

    def extract_gap(chunks: Column, gap: Column) -> Column:
        first, last = (
            F.floor(gap[bound] / _CHUNK_CHARS).cast("int") for bound in ("start", "end")
        )
        segment = F.array_join(
            F.transform(F.sequence(first, last), lambda n: F.get(chunks, n)), ""
        )
        return F.substr(
            segment, gap["start"] % _CHUNK_CHARS + 1, gap["end"] - gap["start"]
        )

    def join_gaps(chunks: Column) -> Column:
        return F.array_join(
            F.transform(gaps, lambda gap: extract_gap(chunks, gap)), placeholder
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0), join_gaps
    )


def _collect_distinct_elements(array_col: str) -> Column:
    """Collect a group's distinct array elements. ``array_distinct`` is quadratic for structs."""

    def deduplicate(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(F.get(sorted_items, i - 1))
        )

    return _evaluate_once(
        F.sort_array(F.flatten(F.collect_list(array_col))), deduplicate
    ).alias(array_col)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _apply_rules(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Scan ``(blob, text, rules)`` rows and return their ledger entries."""

    def find_secrets(text: str, rule_versions: list[str]) -> list[tuple]:
        return [
            (*span, rules[name].kind, name)
            for name in rule_versions
            for span in rules[name].spans(text)
        ]

    def scan_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            findings = map(
                find_secrets, batch["text"].to_pylist(), batch["rules"].to_pylist()
            )
            yield batch["blob"], batch["rules"], list(findings)

    return map_batches(df, scan_batches, _LEDGER_SCHEMA)
