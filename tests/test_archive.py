"""The raw archive holds every record once, whatever the batches and stops."""

import os

from cardlake.session import new_run_dir
from cardlake.streaming import archive


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_archive(spark):
    root = new_run_dir(spark, "test_archive")
    assert archive.compact_archive(spark, root) == []
    assert archive.archive_days(spark, root).count() == 0
