"""Tests for handover history loads: avoiding recomputation and handling edge cases."""

from datetime import datetime

import pytest

from linkflow import schema
from linkflow.operators.checks import DataQualityError
from linkflow.plans.history import VERSION_SCHEMA, HandoverHistory
from tests.compare import collect_sorted_rows
from tests.samples import create_df, handover, with_read_counter

NOON = datetime(2025, 11, 9, 12)


@pytest.fixture
def history(spark, tmp_path) -> HandoverHistory:
    return HandoverHistory(spark, str(tmp_path))


@pytest.fixture
def load(spark):
    return lambda *rows: create_df(spark, rows, **schema.HANDOVER)


def test_initial_load_skips_materialisation(history, load, monkeypatch):
    monkeypatch.setattr(
        "linkflow.plans.history.materialise", lambda _: pytest.fail("copied")
    )
    history.apply(1, load(handover("a", NOON)))
    assert history.read().dtypes == list(VERSION_SCHEMA.items())
    assert collect_sorted_rows(history.as_of(1)) == collect_sorted_rows(
        load(handover("a", NOON))
    )


def test_incremental_load_is_computed_once(history, load):
    history.apply(1, load(handover("a", NOON), handover("b", NOON)))
    load_df, read_counter = with_read_counter(
        load(handover("a", NOON), handover("b", None), handover("c", NOON))
    )
    history.apply(2, load_df)
    versions = collect_sorted_rows(history.read(), "primary_key", "version", "to_load")
    assert versions == [("a", 1, None), ("b", 1, 2), ("b", 2, None), ("c", 1, None)]
    assert read_counter.value == 3


def test_duplicate_key_raises_even_when_row_is_unchanged(history, load):
    row = handover("a", NOON)
    for load_id in (1, 2):
        with pytest.raises(DataQualityError, match="keys of a load must be unique"):
            history.apply(load_id, load(row, row))
        assert not history.table.holds(load_id)
        history.apply(load_id, load(row))
    assert collect_sorted_rows(history.read(), "version", "from_load") == [(1, 1)]


def test_empty_loads_change_no_rows_and_null_keys_always_insert(history, load):
    for load_id, load_df in enumerate([load(), load({}), load({}), load()], 1):
        history.apply(load_id, load_df)
        assert history.table.holds(load_id)
    versions = collect_sorted_rows(
        history.read(), "primary_key", "version", "from_load", "to_load"
    )
    assert versions == [(None, 1, 2, None), (None, 1, 3, None)]
