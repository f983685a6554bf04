"""The command line runs a whole job and prints its summary."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tabletext.__main__ import main


def _run(args: list[str]) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(args)
    return buf.getvalue()


def test_matches_job_from_the_command_line(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    printed = _run(["matches", "--tables", folder, "--out", f"{scratch}/m", "--team", "Pelora"])
    assert "result_share_by_venue" in printed and "Pelora" in printed
    assert os.path.isdir(f"{scratch}/m/head_to_head")


@pytest.mark.parametrize("job,folder_made", [("records", "payer_totals"), ("corpus", "top_vocabulary")])
def test_other_jobs_from_the_command_line(spark, scratch, job, folder_made):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    printed = _run([job, "--tables", folder, "--out", f"{scratch}/{job}"])
    assert folder_made in printed
    assert os.path.isdir(f"{scratch}/{job}/{folder_made}")


def test_corpus_job_reads_text_files(spark, scratch):
    texts = f"{scratch}/texts"
    os.makedirs(texts)
    # Made-up lines of text for the test.
    with open(f"{texts}/a.txt", "w", encoding="utf-8") as f:
        f.write("The cat sat\n\nthe cat, the mat\n")
    printed = _run(["corpus", "--tables", scratch, "--out", f"{scratch}/c", "--corpus", texts])
    assert "top_vocabulary" in printed
