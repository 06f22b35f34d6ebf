"""Erasure shuffles little beyond the lapsed customers' lines, even without broadcast joins."""

import pytest

from tests.builders import fail_once, make_large_history, typed_lines
from tests.comparison import assert_same_rows
from tillroll.plans import erasure
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.sources.warehouse import Warehouse


def history_with_old_lines_of(spark, customer_id):
    old = {"customer_id": customer_id, "invoice_date": "2023-06-01"}
    undated = old | {"invoice_date": "2227-01-01"}
    guest = old | {"customer_id": -1}
    null_customer = old | {"customer_id": None}
    active = old | {"customer_id": 7}
    return make_large_history(
        typed_lines, spark, old, old, undated, guest, null_customer, active
    )


def test_erasure_does_not_shuffle_active_customer_lines(
    shuffling_spark, largest_shuffle, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        shuffling_spark, generate_scratch_database_name(), str(tmp_path)
    )
    warehouse.write("cleaned", history_with_old_lines_of(shuffling_spark, 500))
    fail_once(monkeypatch, erasure, "rescore")

    def erase_until_rescore():
        with pytest.raises(InterruptedError):
            erasure.erase_lapsed(warehouse, "2024-01-01")
        return warehouse.table("cleaned")

    anonymized_df, shuffled_rows = largest_shuffle(erase_until_rescore)
    assert_same_rows(anonymized_df, history_with_old_lines_of(shuffling_spark, -1))
    assert 0 < shuffled_rows < 2000
