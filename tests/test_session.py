"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from phrasescope.session import ensure_checkpoint_dir, fresh_dir, shared_dir


def test_shared_folder_follows_checkpoint_setting(spark, scratch):
    assert shared_dir(spark) == f"{scratch}/shared"
    assert ensure_checkpoint_dir(spark) == f"{scratch}/shared"
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second and first.startswith(f"{scratch}/shared/job-")
