"""Output and checkpoint folders come from the session's checkpoint setting."""

from __future__ import annotations

import os

from tabletext.session import checkpoint_root, fresh_folder


def test_checkpoint_root_is_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_fresh_folders_are_new_and_distinct(spark):
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/tabletext/job-")
    local = a.removeprefix("file:")
    assert not os.path.exists(local)
