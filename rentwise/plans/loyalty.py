"""What customers do over time: retention per starting month, and films rented by the same customers."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.plans.clean import CURRENT_RENTALS_SQL, rentals_with_film
from rentwise.plans.revenue import utc_month
from rentwise.sources.tables import written

BUSIEST = 8  # customers kept apart when pairs of films are counted; each adds a bit to a film's set of them


def renter_cohort_retention(current: DataFrame) -> DataFrame:
    """Per month in which customers began, how many of them rented in each later month, months without any included.

    A customer is reduced to the set of months with rentals before anything else, so a house account weighs as little as
    any other, and what remains is a table of months by months.
    """
    months = current.groupBy("customer_id").agg(F.collect_set(utc_month("rental_date")).alias("months"))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
                    .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_count")))
    last = current.agg(F.max(utc_month("rental_date"))).scalar()
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active_count").alias("cohort_size"))
    number = F.expr("CAST(months_between(month, cohort_month) AS INT)")
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))))
    count = F.coalesce("active_count", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", number.alias("month_number"), "cohort_size", count.alias("active_count"), (count / F.col("cohort_size")).alias("retention"))


RENTER_COHORT_RETENTION_SQL = f"""WITH cur AS ({CURRENT_RENTALS_SQL}),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM cur),
began AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
grid AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort_month, count(*) AS cohort_size FROM began GROUP BY cohort_month))
SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS month_number, cohort_size,
  count(a.customer_id) AS active_count, count(a.customer_id) / cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN began USING (customer_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY g.cohort_month, g.month, cohort_size"""


def films_rented_together(current: DataFrame, inventory: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For each film the ``k`` others rented by the most of the same customers, if those are at least ``least``.

    Pairs of films are built per customer, except for the few BUSIEST customers, whose pairs would outnumber all others.
    Each film carries them as a set of bits instead: pairs that other customers rented too get the bits in common added.
    Pairs that only busy customers rented are ranked between the few different sets of bits.  Of the films with one set
    only the first ``k + 1`` by id can be among a film's ``k`` best, as the film itself may be one of them and any film
    that has more customers stands before them anyway.

    What each customer rented is written once, as several steps need it.  Pairs with too few customers are dropped where they
    are counted, before their two directions are sent on.
    """
    rented = written(rentals_with_film(current.select("inventory_id", "customer_id"), inventory).select("customer_id", "film_id").distinct(),
                     "films-per-customer")
    sizes = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films"))
    first = [row.customer_id for row in sizes.orderBy(F.desc("films"), "customer_id").limit(BUSIEST).collect()]
    bits = reduce(add, [F.max(F.when(F.col("customer_id") == c, 1 << i).otherwise(0)) for i, c in enumerate(first)], F.lit(0))
    films = written(rented.groupBy("film_id").agg(bits.cast("int").alias("busy")), "films-of-busy-customers")
    busy_there = films.select(F.col("film_id").alias("other_film_id"), F.col("busy").alias("busy_there"))
    shared = F.bit_count(F.col("busy").bitwiseAND(F.col("busy_there"))).cast("bigint")

    # Each film gets the rest of a customer's films as one list, which takes less space on the way than pairs.
    others = (rented.where(~F.col("customer_id").isin(first)).join(films, "film_id").groupBy("customer_id")
                    .agg(F.sort_array(F.collect_list(F.struct("film_id", "busy"))).alias("films")))
    after = F.expr("slice(films, i + 2, size(films))")
    lists = (others.select(F.posexplode("films").alias("i", "film"), "films").where("i + 1 < size(films)")
                   .select("film.film_id", "film.busy", F.transform(after, lambda f: f.film_id).alias("others"),
                           F.transform(after, lambda f: f.busy.cast("smallint")).alias("there"))
                   .repartition("film_id"))
    counted = (lists.select("film_id", "busy", F.inline(F.arrays_zip("others", "there")).alias("other_film_id", "busy_there"))
                    .groupBy("film_id", "other_film_id").agg((F.count(F.lit(1)) + F.max(shared)).alias("customer_count"))
                    .where(F.col("customer_count") >= least))
    counted = counted.select(F.inline(F.array(
        F.struct("film_id", "other_film_id", "customer_count"),
        F.struct(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"), "customer_count"))))

    by_id = Window.partitionBy("busy_there").orderBy("other_film_id")
    leading = busy_there.where("busy_there > 0").withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1).drop("_n")
    # At most 2 ** BUSIEST sets, each with k + 1 films.
    sets = films.where("busy > 0").select("busy").distinct()
    by_count = Window.partitionBy("busy").orderBy(F.desc("customer_count"), "other_film_id")
    ranked = (sets.join(F.broadcast(leading), shared >= least).withColumn("customer_count", shared)
                  .withColumn("_n", F.row_number().over(by_count)).where(F.col("_n") <= k + 1))
    only_busy = films.join(ranked.select("busy", "other_film_id", "customer_count"), "busy").where("film_id != other_film_id")

    best = Window.partitionBy("film_id").orderBy(F.desc("customer_count"), "other_film_id")
    return (counted.unionByName(only_busy.select("film_id", "other_film_id", "customer_count"))
                   .repartition("film_id").groupBy("film_id", "other_film_id").agg(F.max("customer_count").alias("customer_count"))
                   .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k))


FILMS_RENTED_TOGETHER_SQL = f"""WITH cur AS ({CURRENT_RENTALS_SQL}),
seen AS (SELECT DISTINCT customer_id, film_id FROM cur JOIN inventory USING (inventory_id)),
pairs AS (
  SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customer_count
  FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL HAVING count(*) >= 2)
SELECT *, CAST(row_number() OVER (PARTITION BY film_id ORDER BY customer_count DESC, other_film_id) AS INTEGER) AS position
FROM pairs QUALIFY position <= 10"""
