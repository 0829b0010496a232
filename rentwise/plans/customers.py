"""Renters and their cities: labels, JSON records, counts per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.status import activity_label, activity_status
from rentwise.plans.clean import CURRENT_RENTALS_SQL


def renter_activity_label(renter: DataFrame) -> DataFrame:
    """Each renter's raw flag and label: active, inactive, or NULL for a NULL flag."""
    return renter.select("customer_id", "active", activity_status("active").alias("status"))


RENTER_ACTIVITY_LABEL_SQL = """SELECT customer_id, active,
  CASE WHEN active = 1 THEN 'active' WHEN active IS NOT NULL THEN 'inactive' END AS status FROM renter"""

RENTER_RECORD_COLUMNS = ("customer_id", "first_name", "last_name", "email", "active", "create_date")


def renter_json_records(renter: DataFrame) -> DataFrame:
    """Each renter as a JSON object; NULL values are kept as JSON null."""
    record = F.to_json(F.struct(*RENTER_RECORD_COLUMNS),
                       {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return renter.select("customer_id", record.alias("record"))


def renter_cities(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Renters with their city: (customer_id, active, city_id, city).

    Renters without a known address or city drop.  ``city`` is the small
    fixed table and may arrive marked for broadcast.  The renter table holds
    each customer_id once and address and city are keyed by their ids, so the
    result has one row per customer: counting its rows counts distinct
    customers, with no extra distinct-aggregation shuffle.
    """
    return (renter.select("customer_id", "address_id", "active")
                  .join(address.select("address_id", "city_id"), "address_id")
                  .join(city.select("city_id", "city"), "city_id")
                  .select("customer_id", "active", "city_id", "city"))


_RENTER_CITIES = """WITH rc AS (
  SELECT r.customer_id, r.active, c.city_id, c.city
  FROM renter r JOIN address a USING (address_id) JOIN city c ON c.city_id = a.city_id)
"""


def city_customers_by_flag(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Customers per city and raw flag, labelled; flags 0, 2 and NULL stay apart."""
    return (renter_cities(renter, address, city)
            .groupBy("city_id", "city", "active")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .select("city_id", "city", "active", activity_label("active").alias("status"), "customer_count")
            .orderBy(F.col("active").asc_nulls_last(), F.col("customer_count").desc()))


CITY_CUSTOMERS_BY_FLAG_SQL = _RENTER_CITIES + """SELECT city_id, city, active,
  CASE WHEN active = 1 THEN 'active' ELSE 'inactive' END AS status, count(DISTINCT customer_id) AS customer_count
FROM rc GROUP BY city_id, city, active ORDER BY active ASC NULLS LAST, customer_count DESC"""


def city_customers_by_label(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Customers per city and label; inactive flags merge, a NULL flag is a NULL label."""
    return (renter_cities(renter, address, city)
            .withColumn("status", activity_status("active"))
            .groupBy("city_id", "status")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.col("status").asc_nulls_first(), F.col("customer_count").desc()))


CITY_CUSTOMERS_BY_LABEL_SQL = _RENTER_CITIES + """SELECT city_id,
  CASE WHEN active = 1 THEN 'active' WHEN active IS NOT NULL THEN 'inactive' END AS status,
  count(DISTINCT customer_id) AS customer_count
FROM rc GROUP BY 1, 2 ORDER BY status ASC NULLS FIRST, customer_count DESC"""


def city_active_inactive_counts(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """One row per city with active and inactive customer counts, most inactive first."""
    active = F.col("active") == 1
    return (renter_cities(renter, address, city)
            .groupBy("city_id", "city")
            .agg(F.count(F.when(active, F.lit(1))).alias("active_count"),
                 F.count(F.when(~active | F.col("active").isNull(), F.lit(1))).alias("inactive_count"))
            .orderBy(F.col("inactive_count").desc(), F.col("city_id").asc()))


CITY_ACTIVE_INACTIVE_COUNTS_SQL = _RENTER_CITIES + """SELECT city_id, city,
  count(DISTINCT CASE WHEN active = 1 THEN customer_id END) AS active_count,
  count(DISTINCT CASE WHEN active IS DISTINCT FROM 1 THEN customer_id END) AS inactive_count
FROM rc GROUP BY city_id, city ORDER BY inactive_count DESC, city_id"""


def renting_customers_by_city(current: DataFrame, renter: DataFrame, address: DataFrame,
                              city: DataFrame) -> DataFrame:
    """(customer_id, city_id, city) for every customer with a current rental.

    Rentals are reduced to distinct customers first -- a partial aggregate, so
    a house account holding a large share of rentals shrinks to one row per
    input partition before any shuffle -- and only then joined to the renter,
    address and city tables.
    """
    customers = current.select("customer_id").distinct()
    return (customers.join(renter_cities(renter, address, city), "customer_id")
                     .select("customer_id", "city_id", "city"))


def customers_per_city(current: DataFrame, renter: DataFrame, address: DataFrame,
                       city: DataFrame) -> DataFrame:
    """Exact number of distinct renting customers per city."""
    return (renting_customers_by_city(current, renter, address, city)
            .groupBy("city_id", "city")
            .agg(F.count(F.lit(1)).alias("customer_count")))


CUSTOMERS_PER_CITY_SQL = f"WITH cur AS ({CURRENT_RENTALS_SQL})" + """
SELECT c.city_id, c.city, count(DISTINCT r.customer_id) AS customer_count
FROM cur r JOIN renter USING (customer_id) JOIN address a USING (address_id) JOIN city c ON c.city_id = a.city_id
GROUP BY c.city_id, c.city"""


def approx_customers_per_city(current: DataFrame, renter: DataFrame, address: DataFrame,
                              city: DataFrame) -> DataFrame:
    """Renting customers per city for dashboards that accept an estimate.

    Customers are distinct before they reach their city, so counting them
    costs less than sketches would, and is exact.
    """
    return customers_per_city(current, renter, address, city).withColumnRenamed("customer_count", "customers_approx")
