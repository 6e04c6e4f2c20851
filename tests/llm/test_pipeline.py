"""Test cleanup of the corpus pipeline's intermediate tables."""

import random

import pytest
from millwright.llm.queries import MIX_CONFIG
from millwright.llm.staging import keep, scratch
from millwright.sources import folders


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as store:
        released = store(spark.range(3))
        stored = store(released)
        store.release(released)
        assert not any(folders.exists(spark, path) for path in released.inputFiles())
        retained = keep(stored)
    assert not any(folders.exists(spark, path) for path in stored.inputFiles())
    assert retained.count() == 3
