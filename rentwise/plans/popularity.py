"""How often films, categories and actors were rented."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.names import full_name
from rentwise.operators.ranking import top_k
from rentwise.plans.clean import CURRENT_RENTALS_SQL, film_actor_pairs, film_category_pairs, rentals_with_film

_CUR = f"WITH cur AS ({CURRENT_RENTALS_SQL})\n"
_FILM_COUNTS = _CUR + """, film_counts AS (
  SELECT i.film_id, count(*) AS rental_count FROM cur r JOIN inventory i USING (inventory_id) GROUP BY i.film_id)
"""


def rentals_per_film(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals per film_id through inventory (film ids need not exist in film).

    Rentals are counted per copy before the copy lookup, so the join sees one
    row per rented copy, and a copy with a very large share of rentals is
    collapsed by the map-side partial count.
    """
    per_copy = current.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rental_count"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .groupBy("film_id").agg(F.sum("rental_count").alias("rental_count")))


def film_rental_counts(current: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals per film with the film's title; films missing from film drop."""
    return (rentals_per_film(current, inventory)
            .join(film.select("film_id", "title"), "film_id")
            .select("film_id", "title", "rental_count"))


FILM_RENTAL_COUNTS_SQL = _FILM_COUNTS + """SELECT fc.film_id, f.title, fc.rental_count
FROM film_counts fc JOIN film f USING (film_id)"""


def top_films_by_rentals(current: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented films, ties broken by smaller film_id."""
    return top_k(rentals_per_film(current, inventory), "rental_count", k, ["film_id"])


TOP_FILMS_BY_RENTALS_SQL = _FILM_COUNTS + """SELECT film_id, rental_count FROM film_counts
ORDER BY rental_count DESC, film_id LIMIT 10"""


def category_rental_counts(current: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame) -> DataFrame:
    """Rentals per category, summed from per-film counts over its distinct films.

    Counting per film first keeps the bridge join at one row per film rather
    than one per rental.
    """
    per_film = rentals_per_film(current, inventory)
    per_category = (per_film.join(film_category_pairs(film_category), "film_id")
                            .groupBy("category_id").agg(F.sum("rental_count").alias("rental_count")))
    return (per_category.join(category.select("category_id", "name"), "category_id")
                        .select("category_id", "name", "rental_count"))


CATEGORY_RENTAL_COUNTS_SQL = _FILM_COUNTS + """SELECT c.category_id, c.name, CAST(sum(f.rental_count) AS BIGINT) AS rental_count
FROM film_counts f JOIN (SELECT DISTINCT film_id, category_id FROM film_category) p USING (film_id)
JOIN category c USING (category_id) GROUP BY c.category_id, c.name"""


def distinct_films_per_customer(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Different films each customer rented (unknown copies dropped)."""
    return (rentals_with_film(current, inventory)
            .groupBy("customer_id").agg(F.count_distinct("film_id").alias("film_count")))


DISTINCT_FILMS_PER_CUSTOMER_SQL = _CUR + """SELECT r.customer_id, count(DISTINCT i.film_id) AS film_count
FROM cur r JOIN inventory i USING (inventory_id) GROUP BY r.customer_id"""


def actors_by_rentals(current: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                      actor: DataFrame, limit: int | None = None) -> DataFrame:
    """Actors ranked by rentals of their films, most first, then by actor id.

    Rentals are counted per film before meeting the actor bridge, so the
    fan-out join sees one row per film; each rental counts once for every
    actor of its film.  Namesakes stay separate (grouped by actor_id).
    """
    per_film = rentals_per_film(current, inventory)
    per_actor = (per_film.join(film_actor_pairs(film_actor), "film_id")
                         .groupBy("actor_id").agg(F.sum("rental_count").alias("rental_count")))
    named = (per_actor.join(actor.select("actor_id", full_name().alias("full_name")), "actor_id")
                      .select("actor_id", "full_name", "rental_count"))
    if limit is not None:
        return top_k(named, "rental_count", limit, ["actor_id"])
    return named.orderBy(F.col("rental_count").desc(), F.col("actor_id").asc())


ACTORS_BY_RENTALS_SQL = _FILM_COUNTS + """SELECT a.actor_id, a.first_name || ' ' || a.last_name AS full_name,
  CAST(sum(f.rental_count) AS BIGINT) AS rental_count
FROM film_counts f JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) p USING (film_id)
JOIN actor a USING (actor_id)
GROUP BY a.actor_id, a.first_name, a.last_name ORDER BY rental_count DESC, a.actor_id"""

ACTORS_BY_RENTALS_TOP10_SQL = ACTORS_BY_RENTALS_SQL + " LIMIT 10"
