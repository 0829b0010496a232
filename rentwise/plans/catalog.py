"""Queries over the catalog: films, categories, actors and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.names import full_name
from rentwise.operators.ranking import argmax_with_ties, top_k_with_ties, top_k_with_ties_per_group
from rentwise.plans.clean import film_actor_pairs, film_category_pairs


def film_projection(film: DataFrame, catalog: str = "rental") -> DataFrame:
    """Select, rename and reorder film columns and add a constant column."""
    return film.select("film_id", F.col("title").alias("film_title"), F.col("rental_rate").alias("rate"),
                       F.col("special_features").alias("features"), F.lit(catalog).alias("catalog"))


FILM_PROJECTION_SQL = """SELECT film_id, title AS film_title, rental_rate AS rate, special_features AS features,
'rental' AS catalog FROM film"""


def films_title_prefix_case_sensitive(film: DataFrame, prefix: str = "A") -> DataFrame:
    """Films whose untrimmed title starts with ``prefix``, case-sensitively."""
    return film.filter(F.col("title").startswith(prefix)).select("film_id", "title")


FILMS_TITLE_PREFIX_CASE_SENSITIVE_SQL = "SELECT film_id, title FROM film WHERE starts_with(title, 'A')"


def title_starts_any_case(prefix: str, title: str = "title"):
    """Title starts with ``prefix`` ignoring the case of its ASCII letters."""
    first = F.col(title).startswith(prefix[:1].lower()) | F.col(title).startswith(prefix[:1].upper())  # reaches the scan
    return first if len(prefix) <= 1 else first & (F.lower(F.substring(title, 1, len(prefix))) == prefix.lower())


def films_title_prefix_any_case(film: DataFrame, prefix: str = "a") -> DataFrame:
    """Films whose untrimmed title starts with ``prefix`` in either case."""
    return film.filter(title_starts_any_case(prefix)).select("film_id", "title")


FILMS_TITLE_PREFIX_ANY_CASE_SQL = "SELECT film_id, title FROM film WHERE substr(title, 1, 1) IN ('a', 'A')"


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct bridge pairs with their category name; unknown categories drop."""
    return (film_category_pairs(film_category)
            .join(category.select("category_id", "name"), "category_id")
            .select("film_id", "category_id", "name"))


FILM_CATEGORY_NAMES_SQL = """SELECT fc.film_id, fc.category_id, c.name
FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc JOIN category c USING (category_id)"""


def stocked_film_ids(inventory: DataFrame) -> DataFrame:
    """Distinct film ids with at least one copy.

    The distinct is a partial aggregate, so a film holding a large share of
    all copies is collapsed map-side before any anti-join shuffles on it.
    """
    return inventory.select("film_id").distinct()


def film_copies_left_join(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every film with each of its copies; a film without copies gets NULLs.

    Written as the inner join of films and copies plus the films without
    copies (the result of a left outer join).  A film with a very large share
    of copies would sit on the non-preserved side of a left outer join, where
    adaptive execution cannot split it; an inner join can be split on either
    side, and the anti-join sees the copies already reduced to distinct ids.
    """
    films = film.select("film_id", "title")
    copies = films.join(inventory.select("film_id", "inventory_id", "store_id"), "film_id")
    empty = (films.join(stocked_film_ids(inventory), "film_id", "left_anti")
                  .select("film_id", "title", F.lit(None).cast("bigint").alias("inventory_id"),
                          F.lit(None).cast("bigint").alias("store_id")))
    return copies.select("film_id", "title", "inventory_id", "store_id").unionByName(empty)


FILM_COPIES_LEFT_JOIN_SQL = """SELECT f.film_id, f.title, i.inventory_id, i.store_id
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id"""


def films_without_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with no copy in inventory, categorised or not (an anti-join)."""
    return film.select("film_id", "title").join(stocked_film_ids(inventory), "film_id", "left_anti")


FILMS_WITHOUT_COPIES_SQL = """SELECT film_id, title FROM film
WHERE film_id NOT IN (SELECT film_id FROM inventory)"""


def films_not_in_inventory(film_category: DataFrame, film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Categorised films without a copy, once per category they belong to.

    Starts from the bridge's distinct pairs, so a film in two categories is
    listed twice and a film without a category is absent.
    """
    return (film_category_pairs(film_category)
            .join(film.select("film_id", "title"), "film_id")
            .join(stocked_film_ids(inventory), "film_id", "left_anti")
            .select("film_id", "title"))


FILMS_NOT_IN_INVENTORY_SQL = """SELECT f.film_id, f.title
FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc JOIN film f USING (film_id)
WHERE fc.film_id NOT IN (SELECT film_id FROM inventory)"""


def category_film_counts(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct films per category (categories with films only), unsorted.

    Counted on the bridge first, then joined to the small category table, so
    the join sees one row per category.
    """
    counts = film_category.groupBy("category_id").agg(F.count_distinct("film_id").alias("film_count"))
    return counts.join(category.select("category_id", "name"), "category_id").select(
        "category_id", "name", "film_count")


def films_per_category(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Films in each category, most first, then by category id."""
    return category_film_counts(film_category, category).orderBy(
        F.col("film_count").desc(), F.col("category_id").asc())


FILMS_PER_CATEGORY_SQL = """SELECT c.category_id, c.name, count(DISTINCT fc.film_id) AS film_count
FROM film_category fc JOIN category c USING (category_id)
GROUP BY c.category_id, c.name ORDER BY film_count DESC, c.category_id"""


def categories_with_most_films(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Every category whose film count equals the largest count."""
    return argmax_with_ties(category_film_counts(film_category, category), "film_count")


CATEGORIES_WITH_MOST_FILMS_SQL = """WITH c AS (
  SELECT c.category_id, c.name, count(DISTINCT fc.film_id) AS film_count
  FROM film_category fc JOIN category c USING (category_id) GROUP BY c.category_id, c.name)
SELECT * FROM c WHERE film_count = (SELECT max(film_count) FROM c)"""


def films_with_top_copy_counts(inventory: DataFrame, k: int = 3) -> DataFrame:
    """Films whose number of copies ranks in the top ``k`` counts, ties kept."""
    counts = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copy_count"))
    return top_k_with_ties(counts, "copy_count", k)


FILMS_WITH_TOP_COPY_COUNTS_SQL = """SELECT film_id, copy_count FROM (
  SELECT film_id, count(*) AS copy_count, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM inventory GROUP BY film_id) WHERE r <= 3"""


def actor_full_names(actor: DataFrame) -> DataFrame:
    """Each actor's display name: first name, one space, last name, as stored."""
    return actor.select("actor_id", full_name().alias("full_name"))


ACTOR_FULL_NAMES_SQL = "SELECT actor_id, first_name || ' ' || last_name AS full_name FROM actor"


def actor_film_counts_in_categories(film_category: DataFrame, film_actor: DataFrame,
                                    categories: DataFrame) -> DataFrame:
    """Distinct films per (category, actor) for the given categories.

    ``categories`` is the set of category ids to count.  Both bridges are
    reduced to distinct pairs before the join, so every (category, actor,
    film) row is unique and a plain count -- a partial aggregate, with no
    distinct-aggregation shuffle -- counts distinct films.
    """
    pairs = film_category_pairs(film_category).join(categories.select("category_id"), "category_id")
    return (pairs.join(film_actor_pairs(film_actor), "film_id")
                 .groupBy("category_id", "actor_id")
                 .agg(F.count(F.lit(1)).alias("film_count")))


def top_actors_in_category(film_category: DataFrame, category: DataFrame, film_actor: DataFrame,
                           actor: DataFrame, name: str = "Children", k: int = 3) -> DataFrame:
    """Actors with the most films in the category named exactly ``name``, ties kept.

    Several categories may carry the name; their films are pooled (distinct
    film ids), and an actor's count is the number of distinct films among
    them -- a plain count, since both sides of the join are distinct.
    """
    chosen = category.filter(F.col("name") == F.lit(name)).select("category_id")
    pairs = film_category_pairs(film_category).join(chosen, "category_id").select("film_id").distinct()
    counts = (pairs.join(film_actor_pairs(film_actor), "film_id")
                   .groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count")))
    top = top_k_with_ties(counts, "film_count", k)
    return (top.join(actor.select("actor_id", full_name().alias("full_name")), "actor_id")
               .select("actor_id", "full_name", "film_count"))


TOP_ACTORS_IN_CATEGORY_SQL = """WITH films AS (
  SELECT DISTINCT fc.film_id FROM film_category fc JOIN category c USING (category_id) WHERE c.name = 'Children'),
counts AS (
  SELECT fa.actor_id, count(DISTINCT fa.film_id) AS film_count
  FROM film_actor fa JOIN films USING (film_id) GROUP BY fa.actor_id),
ranked AS (SELECT *, rank() OVER (ORDER BY film_count DESC) AS r FROM counts)
SELECT r.actor_id, a.first_name || ' ' || a.last_name AS full_name, r.film_count
FROM ranked r JOIN actor a USING (actor_id) WHERE r.r <= 3"""


def top_actors_per_category(film_category: DataFrame, category: DataFrame, film_actor: DataFrame,
                            actor: DataFrame, k: int = 3) -> DataFrame:
    """For every category, the actors with the most films in it, ties kept."""
    cats = category.select("category_id", "name")
    counts = actor_film_counts_in_categories(film_category, film_actor, cats)
    top = top_k_with_ties_per_group(counts, "category_id", "film_count", k)
    return (top.join(cats, "category_id")
               .join(actor.select("actor_id", full_name().alias("full_name")), "actor_id")
               .select("category_id", "name", "actor_id", "full_name", "film_count"))


TOP_ACTORS_PER_CATEGORY_SQL = """WITH counts AS (
  SELECT fc.category_id, fa.actor_id, count(DISTINCT fa.film_id) AS film_count
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
  JOIN category c USING (category_id)
  JOIN film_actor fa USING (film_id)
  GROUP BY fc.category_id, fa.actor_id),
ranked AS (SELECT *, rank() OVER (PARTITION BY category_id ORDER BY film_count DESC) AS r FROM counts)
SELECT r.category_id, c.name, r.actor_id, a.first_name || ' ' || a.last_name AS full_name, r.film_count
FROM ranked r JOIN category c USING (category_id) JOIN actor a USING (actor_id) WHERE r.r <= 3"""
