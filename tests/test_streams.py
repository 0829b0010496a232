"""Streaming jobs: out-of-order arrival, restart from the checkpoint, no double apply."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from rentwise.plans.clean import current_rentals
from rentwise.plans.revenue import category_revenue
from rentwise.sources.upsert import compact
from rentwise.streaming.category_revenue_stream import category_revenue_table, maintain_category_revenue
from rentwise.streaming.rental_stream import current_rentals_table, maintain_current_rentals, rental_changes
from rentwise.streaming.overdue_stream import maintain_overdue_alerts, overdue_alerts
from tests.tiny_tables import tiny_tables, ts
from tests.util import bag, rows_of


def write_parts(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files with rows in shuffled order."""
    (df.withColumn("_r", F.rand(seed)).repartitionByRange(parts, "_r").drop("_r")
       .write.mode("overwrite").parquet(folder))


def move_parts(src: str, dst: str, names: list[str]) -> None:
    Path(dst).mkdir(parents=True, exist_ok=True)
    for name in names:
        Path(src, name).rename(Path(dst, name))


def test_rental_stream_restarts_without_loss(spark, data_dir, scratch):
    rental = spark.read.parquet(str(data_dir / "sf0.001" / "rental.parquet"))
    write_parts(rental, f"{scratch}/parts", 6, seed=11)
    files = sorted(p.name for p in Path(scratch, "parts").glob("*.parquet"))
    move_parts(f"{scratch}/parts", f"{scratch}/source", files[:3])
    for _ in range(2):
        query = maintain_current_rentals(rental_changes(spark, f"{scratch}/source", files_per_batch=1),
                                         f"{scratch}/table", f"{scratch}/checkpoint")
        query.awaitTermination()
        move_parts(f"{scratch}/parts", f"{scratch}/source", files[3:])
        files = files[:3]
    got = current_rentals_table(spark, f"{scratch}/table")
    assert bag(rows_of(got)) == bag(rows_of(current_rentals(rental)))
    query = maintain_current_rentals(rental_changes(spark, f"{scratch}/source"), f"{scratch}/table",
                                     f"{scratch}/checkpoint")
    query.awaitTermination()
    assert got.count() == current_rentals(rental).count()


def test_rental_stream_continues_on_a_compacted_table(spark, data_dir, scratch):
    rental = spark.read.parquet(str(data_dir / "sf0.001" / "rental.parquet"))
    write_parts(rental, f"{scratch}/parts", 4, seed=5)
    files = sorted(p.name for p in Path(scratch, "parts").glob("*.parquet"))
    for table, arrived in (("table", files[:2]), ("compacted", files[2:])):
        move_parts(f"{scratch}/parts", f"{scratch}/source", arrived)
        maintain_current_rentals(rental_changes(spark, f"{scratch}/source", files_per_batch=1), f"{scratch}/{table}",
                                 f"{scratch}/checkpoint").awaitTermination()
        if table == "table":
            compact(spark, f"{scratch}/table", "rental_id", "last_update", f"{scratch}/compacted")
            assert len(list(Path(scratch, "compacted").glob("generation=*"))) == 1
    assert bag(rows_of(current_rentals_table(spark, f"{scratch}/compacted"))) == bag(rows_of(current_rentals(rental)))


def test_category_totals_follow_every_batch(spark, scratch):
    """Payments come before their rentals, a newer version moves a rental to another copy, and the stream restarts each time."""
    t = tiny_tables(spark)
    payments = [t["payment"].where(c) for c in ("payment_id < 4", "payment_id < 2", "payment_id > 3")]
    moved = spark.createDataFrame([(1, ts("2024-01-01 10:00"), 1, 1, None, 1, ts("2024-02-01 00:00"))], t["rental"].schema)
    rentals = [t["rental"].where("rental_id = 3"), t["rental"].where("rental_id != 3"), moved]
    for i, (paid, rented) in enumerate(zip(payments, rentals)):
        paid.coalesce(1).write.mode("append").parquet(f"{scratch}/payment")
        rented.coalesce(1).write.mode("append").parquet(f"{scratch}/rental")
        sources = [spark.readStream.schema(df.schema).parquet(f"{scratch}/{name}") for name, df in (("payment", paid), ("rental", rented))]
        maintain_category_revenue(*sources, t["inventory"], t["film_category"], f"{scratch}/totals").awaitTermination()
        got = category_revenue_table(spark, f"{scratch}/totals", t["category"])
        so_far = [spark.read.parquet(f"{scratch}/{name}") for name in ("payment", "rental")]
        expected = category_revenue(so_far[0], current_rentals(so_far[1]), t["inventory"], t["film_category"], t["category"])
        assert bag(rows_of(got)) == bag(rows_of(expected)) and got.count() == (0, 2, 1)[i]


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    """Copies 1 and 2 hold a film that is due after 3 days, copy 9 is unknown.  Every batch is a run of its own."""
    t = tiny_tables(spark)
    film = t["film"].withColumn("rental_duration", F.lit(3))

    def version(rental, day, back=None, copy=1):
        return rental, ts("2024-01-01 00:00"), copy, 7, back and ts(f"2024-01-{back} 00:00"), 1, ts(f"2024-01-{day} 00:00")

    batches = [
        ([version(1, "01"), version(2, "01", copy=2), version(3, "01", copy=9)], []),
        ([version(3, "04", copy=9)], []),                                              # due now, but not past it
        ([version(3, "05", copy=9)], [(1, "raised"), (2, "raised")]),                  # time alone makes them overdue
        ([version(1, "06", back="03"), version(2, "07", back="06", copy=2)], [(1, "withdrawn"), (2, "changed")]),
        ([version(1, "02"), version(2, "01", copy=2), version(4, "02", back="09")], [(4, "raised")]),  # late and repeated rows
    ]
    for number, (rows, expected) in enumerate(batches):
        spark.createDataFrame(rows, t["rental"].schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rental")
        maintain_overdue_alerts(rental_changes(spark, f"{scratch}/rental"), t["inventory"], film, f"{scratch}/alerts").awaitTermination()
        events = Path(scratch, "alerts", "events")
        seen = spark.read.parquet(str(events)).where(F.col("generation") == number).collect() if events.exists() and any(events.glob("gen*")) else []
        assert sorted((r.rental_id, r.action) for r in seen) == expected, number
    assert sorted((r.rental_id, str(r.return_date)[:10]) for r in overdue_alerts(spark, f"{scratch}/alerts").collect()) == [
        (2, "2024-01-06"), (4, "2024-01-09")]


def many_rentals(spark, folder: str, count: int = 100_000):
    """Made-up rentals of the tiny tables' copies, each changed once later, as a folder and a table."""
    rows = spark.range(2 * count).selectExpr(
        f"id % {count} AS rental_id", "timestamp'2024-01-01' AS rental_date", "(id + id div 7) % 4 + 1 AS inventory_id", "id % 9 AS customer_id",
        f"if(id < {count}, NULL, timestamp'2024-01-01' + make_dt_interval(id % 8)) AS return_date", "1L AS staff_id",
        f"timestamp'2024-01-02' + make_dt_interval(id div {count} * 9) AS last_update")
    rows.repartition(2).write.parquet(folder)
    return spark.read.parquet(folder)


def test_many_payments_in_one_batch(spark, scratch):
    t = tiny_tables(spark)
    rental = many_rentals(spark, f"{scratch}/rental")
    payment = rental.selectExpr("rental_id AS payment_id", "rental_id", "CAST(rental_id % 500 AS decimal(12,2)) / 100 AS amount").selectExpr(
        "payment_id", "rental_id", "CAST(amount AS decimal(12,2)) AS amount")
    payment.write.parquet(f"{scratch}/payment")
    before = time.monotonic()
    maintain_category_revenue(spark.readStream.schema(payment.schema).parquet(f"{scratch}/payment"),
                              rental_changes(spark, f"{scratch}/rental", files_per_batch=1), t["inventory"], t["film_category"],
                              f"{scratch}/totals").awaitTermination()
    assert time.monotonic() - before < 40
    expected = category_revenue(payment, current_rentals(rental), t["inventory"], t["film_category"], t["category"])
    assert bag(rows_of(category_revenue_table(spark, f"{scratch}/totals", t["category"]))) == bag(rows_of(expected))


def test_many_rentals_in_one_batch(spark, scratch):
    t = tiny_tables(spark)
    rental, film = many_rentals(spark, f"{scratch}/rental"), t["film"].withColumn("rental_duration", F.lit(3))
    before = time.monotonic()
    maintain_overdue_alerts(rental_changes(spark, f"{scratch}/rental", files_per_batch=1), t["inventory"], film, f"{scratch}/alerts").awaitTermination()
    assert time.monotonic() - before < 40
    late = current_rentals(rental).where("return_date > timestamp'2024-01-04'").select("rental_id", "customer_id", "return_date")
    alerts = overdue_alerts(spark, f"{scratch}/alerts").select("rental_id", "customer_id", "return_date")
    assert late.count() > 10_000 and late.exceptAll(alerts).count() == alerts.exceptAll(late).count() == 0
