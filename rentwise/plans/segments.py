"""Rental hours per category for two customer segments.

The segments are independent and may overlap: films whose title starts with a
given letter, and customers whose city name contains an ASCII hyphen.

The joins of rentals to renter, address, city, copy, film, bridge and
category are planned around pre-aggregation: hours are summed per
(customer, film) right after the copy lookup, per (film, city segment) after
the customer lookup, and per category after the bridge.  Each join therefore
sees one row per group rather than one per rental, and a customer holding a
large share of rentals is already collapsed before it meets the renter table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.time import epoch_seconds, whole_hours
from rentwise.plans.catalog import title_starts_any_case
from rentwise.plans.clean import CURRENT_RENTALS_SQL, film_category_pairs, rentals_with_film
from rentwise.plans.customers import renter_cities

TITLE_SEGMENT = "title_prefix"
CITY_SEGMENT = "city_contains"


def _segment_totals(current: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame,
                    inventory: DataFrame, film_category: DataFrame, film: DataFrame, category: DataFrame,
                    value: Column, title_match: Column, city_mark: str,
                    outside_adds_zero: bool = True) -> DataFrame:
    """(category_id, name, title_total, city_total) of ``value`` per category.

    NULL values are skipped.  With ``outside_adds_zero`` out-of-segment rows
    add 0, so a total is NULL only when every joined row of the category is in
    the segment with a NULL value; without it they add nothing, so a total is
    NULL when the category has no counted row in the segment.
    """
    rentals = (rentals_with_film(current, inventory)
               .groupBy("customer_id", "film_id").agg(F.sum(value).alias("v")))
    in_city = (renter_cities(renter, address, city)
               .select("customer_id", F.col("city").contains(city_mark).alias("in_city")))
    per_film = (rentals.join(in_city, "customer_id")
                       .groupBy("film_id", "in_city").agg(F.sum("v").alias("v")))
    films = film.select("film_id", title_match.alias("in_title"))
    outside = F.lit(0 if outside_adds_zero else None).cast("bigint")
    per_category = (per_film.join(films, "film_id")
                            .join(film_category_pairs(film_category), "film_id")
                            .groupBy("category_id")
                            .agg(F.sum(F.when(F.col("in_title"), F.col("v")).otherwise(outside)).alias("title_total"),
                                 F.sum(F.when(F.col("in_city"), F.col("v")).otherwise(outside)).alias("city_total")))
    return (per_category.join(category.select("category_id", "name"), "category_id")
                        .select("category_id", "name", "title_total", "city_total"))


def category_segment_hours(current: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame,
                           inventory: DataFrame, film_category: DataFrame, film: DataFrame,
                           category: DataFrame, title_prefix: str = "a", city_mark: str = "-") -> DataFrame:
    """Whole rental hours per category for both segments side by side.

    Hours are floored per rental (-30 minutes is -1); open rentals are NULL.
    The title segment ignores case.
    """
    totals = _segment_totals(current, renter, address, city, inventory, film_category, film, category,
                             whole_hours("rental_date", "return_date"), title_starts_any_case(title_prefix),
                             city_mark)
    return totals.select("category_id", "name", F.col("title_total").alias("title_hours"),
                         F.col("city_total").alias("city_hours"))


_JOINED = f"WITH cur AS ({CURRENT_RENTALS_SQL})" + """, j AS (
  SELECT c.category_id, c.name, f.title, ci.city, r.rental_date, r.return_date,
    CAST(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0) AS BIGINT) AS hours,
    CAST(floor(epoch_us(r.return_date) / 1e6) - floor(epoch_us(r.rental_date) / 1e6) AS BIGINT) AS secs
  FROM cur r JOIN renter re ON re.customer_id = r.customer_id JOIN address a ON a.address_id = re.address_id
  JOIN city ci ON ci.city_id = a.city_id JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN film f ON f.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id)
"""
_SEGMENT_HOURS = _JOINED + """, seg AS (
  SELECT category_id, name,
    CAST(sum(CASE WHEN substr(title, 1, 1) IN ('a', 'A') THEN hours ELSE 0 END) AS BIGINT) AS title_hours,
    CAST(sum(CASE WHEN contains(city, '-') THEN hours ELSE 0 END) AS BIGINT) AS city_hours
  FROM j GROUP BY category_id, name)
"""

CATEGORY_SEGMENT_HOURS_SQL = _SEGMENT_HOURS + "SELECT * FROM seg"


def top_category_whole_hours(current: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame,
                             inventory: DataFrame, film_category: DataFrame, film: DataFrame,
                             category: DataFrame, title_prefix: str = "a", city_mark: str = "-") -> DataFrame:
    """Per segment, every category whose whole-hour total equals the segment's maximum.

    If no row falls in a segment every category totals 0 and all tie.  A NULL
    total never equals the maximum.
    """
    wide = category_segment_hours(current, renter, address, city, inventory, film_category, film,
                                  category, title_prefix, city_mark)
    long = _by_segment(wide, "title_hours", "city_hours", "hours")
    best = F.max("hours").over(Window.partitionBy("segment"))
    return (long.withColumn("_best", best).filter(F.col("hours") == F.col("_best"))
                .select("category_id", "name", "hours", "segment"))


def _by_segment(wide: DataFrame, title_col: str, city_col: str, value: str) -> DataFrame:
    """One row per (category, segment) from the side-by-side totals.

    The result has one row per category and segment, so a window over a
    segment holds at most as many rows as there are categories (a small,
    fixed table) and the wide totals are computed once for both segments.
    """
    return wide.select("category_id", "name", F.expr(
        f"stack(2, '{TITLE_SEGMENT}', {title_col}, '{CITY_SEGMENT}', {city_col}) AS (segment, {value})"))


TOP_CATEGORY_WHOLE_HOURS_SQL = _SEGMENT_HOURS + """, long AS (
  SELECT category_id, name, title_hours AS hours, 'title_prefix' AS segment FROM seg
  UNION ALL SELECT category_id, name, city_hours, 'city_contains' FROM seg)
SELECT category_id, name, hours, segment FROM long l
WHERE hours = (SELECT max(hours) FROM long m WHERE m.segment = l.segment)"""


def top_category_fractional_hours(current: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame,
                                  inventory: DataFrame, film_category: DataFrame, film: DataFrame,
                                  category: DataFrame, title_prefix: str = "A",
                                  city_mark: str = "-") -> DataFrame:
    """Per segment, the one category with the most fractional rental hours.

    Only returned rentals count.  Whole seconds are summed exactly as
    integers and divided by 3600 once, so the result does not depend on the
    order in which partitions are added up.  The title match is
    case-sensitive; ties go to the smaller category id; a segment without
    counted rows gives no row.
    """
    returned = current.filter(F.col("return_date").isNotNull())
    seconds = epoch_seconds("return_date") - epoch_seconds("rental_date")
    totals = _segment_totals(returned, renter, address, city, inventory, film_category, film, category,
                             seconds, F.col("title").startswith(title_prefix), city_mark,
                             outside_adds_zero=False)
    long = _by_segment(totals, "title_total", "city_total", "seconds").filter(F.col("seconds").isNotNull())
    first = F.row_number().over(Window.partitionBy("segment").orderBy(F.col("seconds").desc(),
                                                                      F.col("category_id").asc()))
    return (long.withColumn("_n", first).filter(F.col("_n") == 1)
                .select("category_id", "name", (F.col("seconds").cast("double") / F.lit(3600.0)).alias("hours"),
                        "segment"))


TOP_CATEGORY_FRACTIONAL_HOURS_SQL = _JOINED + """, t AS (
  SELECT category_id, name, sum(secs) / 3600.0 AS hours, 'title_prefix' AS segment FROM j
  WHERE return_date IS NOT NULL AND starts_with(title, 'A') GROUP BY category_id, name
  ORDER BY hours DESC, category_id LIMIT 1),
c AS (
  SELECT category_id, name, sum(secs) / 3600.0 AS hours, 'city_contains' AS segment FROM j
  WHERE return_date IS NOT NULL AND contains(city, '-') GROUP BY category_id, name
  ORDER BY hours DESC, category_id LIMIT 1)
SELECT * FROM t UNION ALL SELECT * FROM c"""
