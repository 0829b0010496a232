"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here opens the tables it needs under ``root`` (one Parquet
file or folder per table), applies the cleaning the raw extracts require --
the latest version of each rental, payments without exact repeats -- and
returns the query's DataFrame.  Jobs that land data write under the shared
folder named by ``spark.checkpoint.dir`` unless given an ``out`` folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from rentwise.plans import (
    catalog, clean, customers, facts, feed, history, loyalty, popularity, rentals, revenue, segments, stockouts,
)
from rentwise.session import shared_dir
from rentwise.sources.tables import RentalTables


def default_out(spark: SparkSession, job: str, root: str) -> str:
    """A stable folder for one job over one input folder, under the shared folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/rentwise/{job}/{tag}"


# Width of the rental-id ranges the maintained current-rental table is partitioned by.
RENTAL_ID_RANGE = 1_000_000


def _current(t: RentalTables) -> DataFrame:
    return clean.current_rentals(t.rental)


def _payments(t: RentalTables) -> DataFrame:
    return clean.distinct_payments(t.payment)


# Catalog -------------------------------------------------------------------

def film_projection(spark: SparkSession, root: str) -> DataFrame:
    """Film columns selected, renamed and reordered, with a constant catalog column."""
    return catalog.film_projection(RentalTables(spark, root).film)


def films_title_prefix_case_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Films whose title starts with capital 'A' (pushed into the scan)."""
    return catalog.films_title_prefix_case_sensitive(RentalTables(spark, root).film)


def films_title_prefix_any_case(spark: SparkSession, root: str) -> DataFrame:
    """Films whose title starts with 'a' or 'A'."""
    return catalog.films_title_prefix_any_case(RentalTables(spark, root).film)


def film_category_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The film-category bridge without exact repeats."""
    return clean.film_category_distinct(RentalTables(spark, root).film_category)


def film_category_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct film-category pairs with the category name."""
    t = RentalTables(spark, root)
    return catalog.film_category_names(t.film_category, t.fixed("category"))


def film_copies_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every film with each of its copies; films without copies keep one row."""
    t = RentalTables(spark, root)
    return catalog.film_copies_left_join(t.film, t.inventory)


def films_without_copies(spark: SparkSession, root: str) -> DataFrame:
    """Films with no copy in inventory."""
    t = RentalTables(spark, root)
    return catalog.films_without_copies(t.film, t.inventory)


def films_not_in_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Categorised films without a copy, once per category."""
    t = RentalTables(spark, root)
    return catalog.films_not_in_inventory(t.film_category, t.film, t.inventory)


def films_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films per category, most first."""
    t = RentalTables(spark, root)
    return catalog.films_per_category(t.film_category, t.fixed("category"))


def categories_with_most_films(spark: SparkSession, root: str) -> DataFrame:
    """Categories tied for the largest film count."""
    t = RentalTables(spark, root)
    return catalog.categories_with_most_films(t.film_category, t.fixed("category"))


def films_with_top_copy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films whose copy count ranks in the top three, ties kept."""
    return catalog.films_with_top_copy_counts(RentalTables(spark, root).inventory)


def actor_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every actor."""
    return catalog.actor_full_names(RentalTables(spark, root).actor)


def top_actors_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Actors with the most films in the Children category, ties kept."""
    t = RentalTables(spark, root)
    return catalog.top_actors_in_category(t.film_category, t.fixed("category"), t.film_actor, t.actor)


def top_actors_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the actors with the most films in it, ties kept."""
    t = RentalTables(spark, root)
    return catalog.top_actors_per_category(t.film_category, t.fixed("category"), t.film_actor, t.actor)


# Rentals -------------------------------------------------------------------

def rental_current_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the rental extract into the current-rental table and return it.

    The table is partitioned by ranges of a million rental ids, so an upsert
    of recent rentals reads only the recent part of the table.
    """
    from rentwise.sources.upsert import upsert_latest
    path = out or default_out(spark, "current_rentals", root)
    return upsert_latest(RentalTables(spark, root).rental, path, "rental_id", "last_update",
                         range_width=RENTAL_ID_RANGE)


def rentals_by_staff(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals handled by staff member 2."""
    return rentals.rentals_by_staff(_current(RentalTables(spark, root)))


def open_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals not yet returned."""
    return rentals.open_rentals(_current(RentalTables(spark, root)))


def rental_duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed seconds of every current rental."""
    return rentals.rental_duration_seconds(_current(RentalTables(spark, root)))


def rental_whole_hours(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed whole hours of every current rental, rounded down."""
    return rentals.rental_whole_hours(_current(RentalTables(spark, root)))


def rental_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Whole epoch seconds of every current rental's start and return."""
    return rentals.rental_epoch_seconds(_current(RentalTables(spark, root)))


def rental_fractional_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of every current rental from whole-second timestamps."""
    return rentals.rental_fractional_hours(_current(RentalTables(spark, root)))


def rental_hour_of_day_delta(spark: SparkSession, root: str) -> DataFrame:
    """Clock hour of return minus clock hour of rental."""
    return rentals.rental_hour_of_day_delta(_current(RentalTables(spark, root)))


def rentals_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and returned rentals per customer."""
    return rentals.rentals_per_customer(_current(RentalTables(spark, root)))


def customers_with_most_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Customers tied for the most rentals."""
    return rentals.customers_with_most_rentals(_current(RentalTables(spark, root)))


def longest_rental_if_over(spark: SparkSession, root: str) -> DataFrame:
    """The longest returned rental in hours, if over 4800 hours."""
    return rentals.longest_rental_if_over(_current(RentalTables(spark, root)))


def rental_orphan_copies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split current rentals into valid and quarantined folders; return the quarantined."""
    t = RentalTables(spark, root)
    path = out or default_out(spark, "rental_orphan_copies", root)
    return rentals.validate_rentals(_current(t), t.inventory, path)


def renter_activity_union(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and payments of every customer on one timeline."""
    t = RentalTables(spark, root)
    return rentals.renter_activity_union(_current(t), _payments(t))


def payment_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """The payment extract without exact repeats."""
    return clean.payment_distinct_rows(RentalTables(spark, root).payment)


# Popularity ----------------------------------------------------------------

def film_rental_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per film with its title."""
    t = RentalTables(spark, root)
    return popularity.film_rental_counts(_current(t), t.inventory, t.film)


def top_films_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The ten most rented films."""
    t = RentalTables(spark, root)
    return popularity.top_films_by_rentals(_current(t), t.inventory)


def category_rental_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per category from per-film counts."""
    t = RentalTables(spark, root)
    return popularity.category_rental_counts(_current(t), t.inventory, t.film_category, t.fixed("category"))


def distinct_films_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Different films each customer rented."""
    t = RentalTables(spark, root)
    return popularity.distinct_films_per_customer(_current(t), t.inventory)


def actors_by_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Actors ranked by rentals of their films."""
    t = RentalTables(spark, root)
    return popularity.actors_by_rentals(_current(t), t.inventory, t.film_actor, t.actor)


def actors_by_rentals_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten actors whose films were rented most."""
    t = RentalTables(spark, root)
    return popularity.actors_by_rentals(_current(t), t.inventory, t.film_actor, t.actor, limit=10)


# Revenue -------------------------------------------------------------------

def payment_category_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each payment traced to every category it credits."""
    t = RentalTables(spark, root)
    return revenue.payment_category_lines(t.payment, _current(t), t.inventory, t.film_category)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to every category, highest first."""
    t = RentalTables(spark, root)
    return revenue.category_revenue(t.payment, _current(t), t.inventory, t.film_category, t.fixed("category"))


def top_revenue_category(spark: SparkSession, root: str) -> DataFrame:
    """The category earning the most."""
    t = RentalTables(spark, root)
    return revenue.top_revenue_category(t.payment, _current(t), t.inventory, t.film_category,
                                        t.fixed("category"))


def top_films_by_revenue_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Films in the top three revenue ranks, ties kept."""
    t = RentalTables(spark, root)
    return revenue.top_films_by_revenue_with_ties(t.payment, _current(t), t.inventory)


def payment_totals_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Total and number of payments per customer."""
    return revenue.payment_totals_per_customer(_payments(RentalTables(spark, root)))


def staff_payment_split(spark: SparkSession, root: str) -> DataFrame:
    """Charges and refunds per staff member in one pass."""
    return revenue.staff_payment_split(_payments(RentalTables(spark, root)))


def renters_sorted_by_city_and_spend(spark: SparkSession, root: str) -> DataFrame:
    """Renters ordered by city, then amount paid."""
    t = RentalTables(spark, root)
    return revenue.renters_sorted_by_city_and_spend(t.renter, t.address, t.fixed("city"), _payments(t))


# Customers -----------------------------------------------------------------

def renter_activity_label(spark: SparkSession, root: str) -> DataFrame:
    """Each renter's raw activity flag and label."""
    return customers.renter_activity_label(RentalTables(spark, root).renter)


def renter_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each renter as a JSON record with nulls kept."""
    return customers.renter_json_records(RentalTables(spark, root).renter)


def city_customers_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Customers per city and raw activity flag."""
    t = RentalTables(spark, root)
    return customers.city_customers_by_flag(t.renter, t.address, t.fixed("city"))


def city_customers_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Customers per city and activity label."""
    t = RentalTables(spark, root)
    return customers.city_customers_by_label(t.renter, t.address, t.fixed("city"))


def city_active_inactive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active and inactive customers per city, most inactive first."""
    t = RentalTables(spark, root)
    return customers.city_active_inactive_counts(t.renter, t.address, t.fixed("city"))


def customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct renting customers per city."""
    t = RentalTables(spark, root)
    return customers.customers_per_city(_current(t), t.renter, t.address, t.fixed("city"))


def approx_customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct renting customers per city (HyperLogLog++)."""
    t = RentalTables(spark, root)
    return customers.approx_customers_per_city(_current(t), t.renter, t.address, t.fixed("city"))


# Segments ------------------------------------------------------------------

def _segment_inputs(t: RentalTables) -> tuple:
    return (_current(t), t.renter, t.address, t.fixed("city"), t.inventory, t.film_category, t.film,
            t.fixed("category"))


def category_segment_hours(spark: SparkSession, root: str) -> DataFrame:
    """Whole rental hours per category for both segments side by side."""
    return segments.category_segment_hours(*_segment_inputs(RentalTables(spark, root)))


def top_category_whole_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the categories with the most whole rental hours, ties kept."""
    return segments.top_category_whole_hours(*_segment_inputs(RentalTables(spark, root)))


def top_category_fractional_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the category with the most fractional rental hours."""
    return segments.top_category_fractional_hours(*_segment_inputs(RentalTables(spark, root)))


# Feed ----------------------------------------------------------------------

def feed_records_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every usable feed fetch."""
    return feed.feed_records_decode(RentalTables(spark, root).stock_feed)


def feed_ingest_failures(spark: SparkSession, root: str) -> DataFrame:
    """Feed fetches that cannot be landed, with the reason."""
    return feed.feed_ingest_failures(RentalTables(spark, root).stock_feed)


def feed_request_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The JSON request body for every store and date to fetch."""
    return feed.feed_request_bodies(RentalTables(spark, root).stock_feed)


def feed_ingest_by_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the newest usable fetch of every (store, date) and return the landed records."""
    path = out or default_out(spark, "feed_landed", root)
    feed.land_feed(RentalTables(spark, root).stock_feed, path)
    return feed.read_landed(spark, path)


def out_of_stock_films_by_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Out-of-stock films per date, read from the landed feed (landing it first)."""
    landed = feed_ingest_by_date(spark, root, out)
    return feed.out_of_stock_films_by_date(landed, RentalTables(spark, root).film)


# Exports and the all-reports run ---------------------------------------------

EXPORTED_TABLES = ("category", "city", "address", "inventory", "renter")


def table_set_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export category, city, address, inventory and renter as CSV; rows written per table."""
    from rentwise.sources.csv_export import export_table_set
    t = RentalTables(spark, root)
    path = out or default_out(spark, "table_set_csv_export", root)
    return export_table_set(t.table, {name: None for name in EXPORTED_TABLES}, path)


TABLE_SET_CSV_EXPORT_SQL = """SELECT 'category' AS table_name, count(*) AS row_count FROM category
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'renter', count(*) FROM renter"""


def table_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export address as CSV and return the export read back with the table's schema."""
    from rentwise.sources.csv_export import read_csv_export, write_csv
    address = RentalTables(spark, root).address
    path = out or default_out(spark, "table_csv_export", root) + "/address"
    write_csv(address, path, address.columns)
    return read_csv_export(spark, path, address.schema)


TABLE_CSV_EXPORT_SQL = "SELECT * FROM address"


def rental_reports_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run all rental reports and write each to its own folder; one row per report."""
    from rentwise.plans.run_all import run_rental_reports
    return run_rental_reports(spark, root, out or default_out(spark, "rental_reports_run", root))


# Further reports ---------------------------------------------------------------

def overdue_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals kept past their film's rental duration, open ones judged at the extract's latest update."""
    from pyspark.sql import functions as F
    t = RentalTables(spark, root)
    as_of = t.rental.agg(F.max("last_update")).scalar()
    return rentals.overdue_rentals(_current(t), t.inventory, t.film, as_of)


def store_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and payment count per store and UTC month."""
    t = RentalTables(spark, root)
    return revenue.store_monthly_revenue(t.payment, _current(t), t.inventory)


def extract_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows affected by each known defect of the raw extracts, one row per check."""
    from rentwise.plans.quality import extract_quality_checks as checks
    t = RentalTables(spark, root)
    return checks(t.rental, t.payment, t.inventory, t.film, t.film_category, t.film_actor)


# Stock ---------------------------------------------------------------------------

def film_stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which every copy of a film in a store was out on rental."""
    t = RentalTables(spark, root)
    return stockouts.film_stockout_periods(_current(t), t.inventory)


def stockout_transfer_options(spark: SparkSession, root: str) -> DataFrame:
    """For each period out of stock, the other stores that had idle copies all through it."""
    t = RentalTables(spark, root)
    return stockouts.stockout_transfer_options(_current(t), t.inventory)


def stock_feed_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """What the feed reported per store and date, against what rentals and copies show."""
    t = RentalTables(spark, root)
    return stockouts.stock_feed_accuracy(t.stock_feed, _current(t), t.inventory)


def feed_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stores and dates for which the feed still has to be fetched."""
    t = RentalTables(spark, root)
    return feed.feed_backfill_plan(t.stock_feed, t.inventory)


# History, facts and customers over time --------------------------------------------

def rental_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the written history of all rental versions up to date with the change extract."""
    return history.update_history(RentalTables(spark, root).rental, out or default_out(spark, "rental_version_history", root))


CHANGES_SINCE, CHANGES_UNTIL = "2021-10-15 14:30", "2022-10-20 14:30"


def rental_changes_between(spark: SparkSession, root: str, since: str = CHANGES_SINCE, until: str = CHANGES_UNTIL) -> DataFrame:
    """Rentals added or changed between two moments (ISO texts, UTC), with the columns that changed."""
    moments = (dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) for text in (since, until))
    return history.rental_changes_between(RentalTables(spark, root).rental, *moments)


def rental_fact_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one clean row per rental with film, store, city and money paid; payments without a known rental go apart."""
    t = RentalTables(spark, root)
    return facts.load_rental_facts(_current(t), t.payment, t.inventory, t.film_category, t.renter, t.address,
                                   out or default_out(spark, "rental_fact_load", root))


def unlinked_payment_match(spark: SparkSession, root: str) -> DataFrame:
    """For each payment without a known rental, the rental it most likely belongs to."""
    t = RentalTables(spark, root)
    return facts.unlinked_payment_match(t.payment, _current(t))


def renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers keep renting in the months after their first rental."""
    return loyalty.renter_cohort_retention(_current(RentalTables(spark, root)))


def films_rented_together(spark: SparkSession, root: str) -> DataFrame:
    """For each film, the ten films most often rented by the same customers."""
    t = RentalTables(spark, root)
    return loyalty.films_rented_together(_current(t), t.inventory)
