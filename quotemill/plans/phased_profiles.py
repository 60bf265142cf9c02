"""Build the profile report in three persisted phases, so steps can be reused and runs resumed."""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill import filesystem
from quotemill.operators import profiles
from quotemill.operators.sizing import scoped_parallelism
from quotemill.plans import reports
from quotemill.sources.reports import read_labelled_profiles, read_report
from quotemill.sources.text import folder_fingerprint, read_quote_folder_compacted

logger = logging.getLogger(__name__)

STAMP_FILE = "_BUILT_FROM"


@dataclass(frozen=True)
class PhasedProfileJob:
    """Write word occurrences, then counts per author and word, then the profile report.

    Each phase reads the previous phase's output. On completion, it writes a marker file to its own
    folder with a fingerprint of the job's input and options. A resumed run reuses a folder only if
    that marker matches, so partial or stale output is never treated as complete.
    """

    spark: SparkSession
    input_dir: str
    words_dir: str
    counts_dir: str
    profiles_dir: str
    legacy: bool = False
    single_file: bool = False

    @classmethod
    def under(
        cls, spark: SparkSession, input_dir: str, output_root: str, **options: bool
    ):
        """Create a job that writes its three outputs to subfolders of ``output_root``."""
        names = ("author_words", "author_word_counts", "profiles")
        return cls(
            spark, input_dir, *(f"{output_root}/{name}" for name in names), **options
        )

    def run(self, *, resume: bool = False) -> list[str]:
        """Run the phases in order and return the folders written. Any failure aborts the job.

        With ``resume``, start at the first incomplete phase.
        """
        filesystem.require_disjoint_paths(
            self.spark,
            self.input_dir,
            self.words_dir,
            self.counts_dir,
            self.profiles_dir,
        )
        base_fingerprint = f"{folder_fingerprint(self.spark, self.input_dir)} single_file={self.single_file}"
        phases = [
            (self.write_words, self.words_dir, base_fingerprint),
            (self.write_counts, self.counts_dir, base_fingerprint),
            (
                self.write_profiles,
                self.profiles_dir,
                f"{base_fingerprint} legacy={self.legacy}",
            ),
        ]
        written_dirs = []
        for phase, (write, folder, fingerprint) in enumerate(phases, start=1):
            marker_path = f"{folder}/{STAMP_FILE}"
            marker = f"phase {phase} of {fingerprint}"
            if (
                resume
                and not written_dirs
                and filesystem.read_marker(self.spark, marker_path) == marker
            ):
                logger.info("phase %d is already complete in %s", phase, folder)
                continue
            write()
            filesystem.write_marker(self.spark, marker_path, marker)
            written_dirs.append(folder)
        return written_dirs

    def write_words(self) -> None:
        """Phase 1: write every word occurrence in the input with its author."""
        quotes = read_quote_folder_compacted(self.spark, self.input_dir)
        with self._tasks_for(self.input_dir):
            reports.write_author_words(
                quotes, self.words_dir, single_file=self.single_file
            )

    def write_counts(self) -> None:
        """Phase 2: count the occurrences of each distinct line from phase 1."""
        word_lines = self._lines(self.words_dir)
        with self._tasks_for(self.words_dir):
            reports.write_line_counts(
                word_lines, self.counts_dir, single_file=self.single_file
            )

    def write_profiles(self) -> None:
        """Phase 3: concatenate the counts from phase 2 into one line per label."""
        with self._tasks_for(self.counts_dir):
            reports.write_profile_report(
                self._entries(), self.profiles_dir, single_file=self.single_file
            )

    def read_result(self, *, numbered: bool = False) -> DataFrame:
        """Read the finished report as ``(label, n_entries, report_line)``."""
        lines = read_labelled_profiles(
            self.spark, self.profiles_dir, legacy=self.legacy, numbered=numbered
        )
        return profiles.with_entry_counts(lines, self._entries(), "label")

    def _tasks_for(self, folder: str) -> AbstractContextManager[None]:
        return scoped_parallelism(
            self.spark, filesystem.disk_usage(self.spark, folder).n_bytes
        )

    def _entries(self) -> DataFrame:
        return profiles.parse_labelled_entries(
            self._lines(self.counts_dir), legacy=self.legacy
        )

    def _lines(self, folder: str) -> DataFrame:
        return read_report(self.spark, folder).toDF("line_text")


def phased_profile_job(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    *,
    legacy: bool = False,
    single_file: bool = False,
    resume: bool = False,
) -> None:
    """Write the profile report and keep both intermediate outputs alongside it."""
    job = PhasedProfileJob.under(
        spark, input_dir, output_root, legacy=legacy, single_file=single_file
    )
    job.run(resume=resume)
