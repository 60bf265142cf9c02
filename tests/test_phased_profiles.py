from dataclasses import replace
from pathlib import Path

import pytest

from quotemill.plans.phased_profiles import PhasedProfileJob
from tests.support import plain, samples
from tests.support.results import list_part_files, read_output_lines

PHASES = ("write_words", "write_counts", "write_profiles")


@pytest.fixture
def job(spark, tmp_path):
    input_dir = samples.write_lines(tmp_path / "input", samples.EDGE_CASE_LINES)
    return PhasedProfileJob.under(spark, input_dir, str(tmp_path / "output"))


def phase_output_dirs(job):
    return [job.words_dir, job.counts_dir, job.profiles_dir]


def assert_complete(job, lines):
    expected = plain.reports(lines)
    count_lines = expected["author_word_counts"]
    assert sorted(read_output_lines(job.words_dir)) == sorted(expected["author_words"])
    assert read_output_lines(job.counts_dir) == count_lines
    assert read_output_lines(job.profiles_dir) == plain.profile_report(
        count_lines, job.legacy
    )


def run_until_failure(job, phase, leave_partial_output=True):
    def fail(_):
        if leave_partial_output:
            # Simulate the truncated part file that a killed job would leave behind.
            samples.write_files(
                Path(phase_output_dirs(job)[phase]), {"part-00000": b"Half\twri"}
            )
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PhasedProfileJob, PHASES[phase], fail)
        job.run()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("legacy", [False, True])
def test_run_persists_output_of_all_three_phases(job, legacy):
    job = replace(job, legacy=legacy, single_file=legacy)
    assert job.run() == phase_output_dirs(job)
    assert_complete(job, samples.EDGE_CASE_LINES)
    assert all(
        (len(list_part_files(phase_dir)) == 1) == job.single_file
        for phase_dir in phase_output_dirs(job)
    )


@pytest.mark.parametrize("phase", range(3))
def test_resume_starts_from_failed_phase(job, phase):
    run_until_failure(job, phase)
    assert not any(
        Path(downstream_dir).exists()
        for downstream_dir in phase_output_dirs(job)[phase + 1 :]
    )
    assert job.run(resume=True) == phase_output_dirs(job)[phase:]
    assert_complete(job, samples.EDGE_CASE_LINES)


def test_resume_recomputes_stale_output_after_input_changes(job):
    job.run()
    new_lines = ["Bo Chen\tentirely different words"]
    samples.write_lines(Path(job.input_dir), new_lines)
    run_until_failure(job, 1, leave_partial_output=False)
    assert job.run(resume=True) == phase_output_dirs(job)[1:]
    assert_complete(job, new_lines)


def test_resume_reruns_only_phases_affected_by_changed_option(job):
    job.run()
    assert job.run(resume=True) == []
    assert replace(job, legacy=True).run(resume=True) == [job.profiles_dir]


def test_entry_count_is_correct_when_author_name_contains_delimiters(job):
    job = replace(job, legacy=True)
    job.run()
    n_entries = {row.label: row.n_entries for row in job.read_result().collect()}
    assert n_entries["Lis=>"] == len(["looks", "like", "entries"])
