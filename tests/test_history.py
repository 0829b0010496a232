"""The version history and the changes between two moments, on made-up versions of a few rentals."""

from __future__ import annotations

import random
from pathlib import Path

from rentwise.plans.history import rental_changes_between, rental_version_history, update_history
from tests.tiny_tables import ts
from tests.util import bag, rows_of

SCHEMA = ("rental_id bigint, rental_date timestamp, inventory_id bigint, customer_id bigint, return_date timestamp, "
          "staff_id bigint, last_update timestamp")


def version(rental: int, day: int, back: bool = False, copy: int = 1, staff: int | None = 1) -> tuple:
    return (rental, ts("2024-01-01 10:00"), copy, 7, ts("2024-01-03 10:00") if back else None, staff, ts(f"2024-01-{day:02} 00:00"))


def test_any_order_and_split_gives_the_same_history(spark, scratch):
    rows = [version(r, day, back=day > 4, copy=day % 3) for r in range(6) for day in range(1, 2 + r)]
    expected = bag(rows_of(rental_version_history(spark.createDataFrame(rows, SCHEMA))))
    assert sum(row[-1] for row in expected) == 6
    for seed in range(3):
        order = random.Random(seed).sample(rows + rows[:5], len(rows) + 5)
        for part in (order[:7], order[7:8], order[8:]):
            history = update_history(spark.createDataFrame(part, SCHEMA), f"{scratch}/{seed}")
        assert bag(rows_of(history)) == expected


def test_a_rerun_adds_nothing_and_completes_a_cut_off_write(spark, scratch):
    first, second = [version(1, 1), version(2, 1)], [version(1, 3, back=True), version(1, 2), version(2, 5)]
    update_history(spark.createDataFrame(first, SCHEMA), f"{scratch}/t")
    update_history(spark.createDataFrame(second, SCHEMA), f"{scratch}/t")

    def files():
        return {p: p.stat().st_size for p in Path(scratch, "t").rglob("*.parquet")}

    before = files()
    expected = bag(rows_of(update_history(spark.createDataFrame(second + first, SCHEMA), f"{scratch}/t")))
    assert files() == before
    # The write of a batch stopped half-way: one new version is there, the row before it still has no end.
    update_history(spark.createDataFrame(first, SCHEMA), f"{scratch}/cut")
    spark.createDataFrame([(*version(1, 3, back=True)[:6], ts("2024-01-03 00:00"), None)],
                          SCHEMA.replace("last_update", "valid_from") + ", valid_to timestamp").write.parquet(f"{scratch}/cut/generation=5")
    assert bag(rows_of(update_history(spark.createDataFrame(second, SCHEMA), f"{scratch}/cut"))) == expected


def test_an_empty_batch_makes_an_empty_history(spark, scratch):
    assert update_history(spark.createDataFrame([], SCHEMA), f"{scratch}/none").count() == 0


def test_changes_between_two_moments(spark):
    rows = [version(1, 1), version(1, 5, back=True),                      # came back
            version(2, 5),                                                # new
            version(3, 1), version(3, 5),                                 # only touched
            version(4, 1), version(4, 4, copy=2), version(4, 5),          # changed and changed back
            version(5, 1, staff=None), version(5, 5, copy=3),             # two columns, one of them null before
            version(6, 9),                                                # not known yet
            version(7, 1), version(7, 9, copy=4)]                         # changes later
    got = rental_changes_between(spark.createDataFrame(rows + rows, SCHEMA), ts("2024-01-02 00:00"), ts("2024-01-05 00:00"))
    assert {(r.rental_id, r.change, tuple(r.changed_columns)) for r in got.collect()} == {
        (1, "changed", ("return_date",)), (2, "added", ()), (5, "changed", ("inventory_id", "staff_id"))}
