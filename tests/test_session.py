"""The shared work folder comes from the session's checkpoint setting."""

from thermofeed.session import checkpoint_dir, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
