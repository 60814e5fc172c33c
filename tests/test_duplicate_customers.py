"""Merging customers registered twice: a second merge finds nothing left to do."""

import os

from dispensary.plans import maintenance_jobs
from tests.conftest import data_dir


def test_merging_again_changes_nothing(spark, scratch):
    root = os.path.join(scratch, "store")
    first = maintenance_jobs.merge_duplicate_customers(spark, data_dir("odd"), out=root)
    want = sorted(map(tuple, first.drop("merged").collect()))
    assert first.where("merged > 1").count() > 0
    again = maintenance_jobs.merge_duplicate_customers(spark, root, out=root)
    assert again.where("merged > 1").isEmpty()
    assert sorted(map(tuple, again.drop("merged").collect())) == want
