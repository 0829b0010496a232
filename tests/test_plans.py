"""Plan shape: no Cartesian products or Python in reports, pushdown and pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from rentwise import jobs

REPORTS = [
    jobs.films_per_category, jobs.actors_by_rentals, jobs.top_revenue_category, jobs.category_revenue,
    jobs.films_not_in_inventory, jobs.top_actors_in_category, jobs.top_actors_per_category,
    jobs.city_customers_by_flag, jobs.city_customers_by_label, jobs.city_active_inactive_counts,
    jobs.top_category_whole_hours, jobs.top_category_fractional_hours, jobs.customers_per_city,
    jobs.films_with_top_copy_counts, jobs.top_films_by_revenue_with_ties, jobs.feed_records_decode,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_cartesian_product_or_python(spark, data_dir, job):
    text = plan_text(job(spark, str(data_dir / "sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


def test_prefix_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.films_title_prefix_case_sensitive(spark, str(data_dir / "sf0.001")))
    assert "StringStartsWith(title,A)" in text


def test_rental_merge_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.rental_duration_seconds(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp,return_date:timestamp,last_update:timestamp>" in text
    assert "partial_max_by" in text


def test_customer_counts_are_partial_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.rentals_per_customer(spark, str(data_dir / "sf0.001")))
    assert "partial_count" in text
    text = plan_text(jobs.customers_per_city(spark, str(data_dir / "sf0.001")))
    assert "Exchange hashpartitioning(customer_id" in text


def test_payments_are_shuffled_once_for_revenue(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.top_revenue_category(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("REPARTITION_BY_COL") == 1
    assert "hashpartitioning(payment_id" not in text


def test_films_rented_together_reads_the_rentals_once(spark, data_dir):
    root = data_dir / "sf0.001"
    assert not [f for f in jobs.films_rented_together(spark, str(root)).inputFiles() if str(root) in f]
