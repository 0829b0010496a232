"""Films out of stock: when every copy in a store was out on rental, and what the stores' feed said about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.asof import join_latest_before
from rentwise.operators.intervals import FOREVER, merge_periods, periods_with_all
from rentwise.plans.clean import CURRENT_RENTALS_SQL
from rentwise.plans.feed import USABLE_ITEMS_SQL, winning_fetches
from rentwise.sources.tables import written

MICROS_PER_DAY = 86_400_000_000


def _copies(inventory: DataFrame) -> DataFrame:
    return inventory.select("inventory_id", "film_id", "store_id").dropDuplicates(["inventory_id"])


def copy_absences(current: DataFrame) -> DataFrame:
    """Unbroken periods in which each copy was out: inventory_id, out_from, out_until (NULL: for good).

    Rentals of one copy may overlap or touch; one that came back at or before its start holds nothing.
    """
    out = current.where("return_date IS NULL OR return_date > rental_date").select(
        "inventory_id", F.unix_micros("rental_date").alias("out_from"), F.unix_micros("return_date").alias("out_until"))
    return merge_periods(out, ["inventory_id"], "out_from", "out_until")


def _stockouts(absences: DataFrame, copies: DataFrame) -> DataFrame:
    per_film = copies.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copy_count"))
    out = absences.join(copies, "inventory_id")
    return periods_with_all(out, ["store_id", "film_id"], "out_from", "out_until", per_film, "copy_count")


def _as_times(periods: DataFrame) -> DataFrame:
    return periods.withColumns({c: F.timestamp_micros(c) for c in ("out_from", "out_until")})


def film_stockout_periods(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """The longest unbroken periods in which all copies of a film in a store were out, with the number of copies."""
    return _as_times(_stockouts(copy_absences(current), _copies(inventory)))


FILM_STOCKOUT_PERIODS_SQL = f"""WITH cur AS ({CURRENT_RENTALS_SQL}),
copies AS (SELECT DISTINCT inventory_id, film_id, store_id FROM inventory),
away AS (
  SELECT inventory_id, store_id, film_id, rental_date AS a, coalesce(return_date, TIMESTAMP '9999-01-01') AS b
  FROM cur JOIN copies USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
moments AS (SELECT store_id, film_id, a AS t FROM away UNION SELECT store_id, film_id, b FROM away),
steps AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM moments),
held AS (
  SELECT s.store_id, s.film_id, s.t, s.u, count(DISTINCT w.inventory_id) AS n
  FROM steps s LEFT JOIN away w ON w.store_id = s.store_id AND w.film_id = s.film_id AND w.a <= s.t AND w.b > s.t
  GROUP BY ALL),
full_steps AS (
  SELECT h.*, c.n AS copy_count, lag(h.u) OVER (PARTITION BY store_id, film_id ORDER BY h.t) AS before
  FROM held h JOIN (SELECT store_id, film_id, count(*) AS n FROM copies GROUP BY ALL) c USING (store_id, film_id)
  WHERE h.n = c.n),
runs AS (
  SELECT *, sum(CASE WHEN before = t THEN 0 ELSE 1 END) OVER (PARTITION BY store_id, film_id ORDER BY t) AS run
  FROM full_steps)
SELECT store_id, film_id, min(t) AS out_from, nullif(max(u), TIMESTAMP '9999-01-01') AS out_until, any_value(copy_count) AS copy_count
FROM runs GROUP BY store_id, film_id, run"""


def _day(micros: str | Column) -> Column:
    return F.floor((F.col(micros) if isinstance(micros, str) else micros) / F.lit(MICROS_PER_DAY)).cast("bigint")


def stock_feed_accuracy(stock_feed: DataFrame, current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and date with a usable fetch: how many of the films reported out of stock were, and how many were missed.

    Periods out of stock become runs of whole days per film, which are never spread over their days.  Reported films look up
    the run that began last on or before their date.  The films out on each date come from a running sum: a run adds one
    film from its first day and takes it away after its last.
    """
    copies = _copies(inventory)
    periods = _stockouts(copy_absences(current), copies)
    last_day = _day(F.col("out_until") - 1)
    # Written, as both lookups below read them: a task then sorts for one step at a time, and the work is done once.
    days = written(merge_periods(periods.select("store_id", "film_id", _day("out_from").alias("first_day"), (last_day + 1).alias("after")),
                                 ["store_id", "film_id"], "first_day", "after"), "stockout-days")

    pairs = winning_fetches(stock_feed).select("store_id", "request_date", "records", F.unix_date("request_date").cast("bigint").alias("day"))
    reported = (pairs.select("store_id", "request_date", "day", F.explode("records.product_id").alias("film_id"))
                     .where("film_id IS NOT NULL").distinct())
    looked_up = join_latest_before(reported, days, ["store_id", "film_id"], "day", "first_day")
    was_out = F.col("match").isNotNull() & (F.coalesce("match.after", F.lit(FOREVER)) > F.col("day"))
    held = copies.select("store_id", "film_id").distinct().withColumn("held", F.lit(True))
    judged = looked_up.join(held, ["store_id", "film_id"], "left").select(
        "store_id", "request_date", was_out.alias("out"), F.coalesce("held", F.lit(False)).alias("held"))
    reports = judged.groupBy("store_id", "request_date").agg(
        F.count(F.lit(1)).alias("reported"), F.count_if("out").alias("confirmed"), F.count_if(~F.col("held")).alias("no_copy"))

    begun = days.select("store_id", F.col("first_day").alias("day"), F.lit(1).alias("step"))
    ended = days.where("after IS NOT NULL").select("store_id", F.col("after").alias("day"), F.lit(-1).alias("step"))
    steps = begun.unionByName(ended).groupBy("store_id", "day").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    films_out = steps.select("store_id", "day", F.sum("step").over(so_far).alias("films_out"))
    dated = join_latest_before(pairs.select("store_id", "request_date", "day"), films_out, ["store_id"], "day", "day")

    def counted(column):
        return F.coalesce(column, F.lit(0)).cast("bigint")

    reported_count, confirmed, no_copy = counted("reported"), counted("confirmed"), counted("no_copy")
    return dated.join(reports, ["store_id", "request_date"], "left").select(
        "store_id", "request_date", reported_count.alias("reported_count"), confirmed.alias("confirmed_count"),
        no_copy.alias("no_copy_count"), (reported_count - confirmed - no_copy).alias("in_stock_count"),
        (counted("match.films_out") - confirmed).alias("missed_count"))


STOCK_FEED_ACCURACY_SQL = USABLE_ITEMS_SQL + f""", pairs AS (
  SELECT store_id, request_date, fetch_id FROM usable
  QUALIFY row_number() OVER (PARTITION BY store_id, request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
reported AS (
  SELECT DISTINCT p.store_id, p.request_date, d.product_id AS film_id
  FROM pairs p JOIN decoded d USING (fetch_id) WHERE d.product_id IS NOT NULL),
periods AS ({FILM_STOCKOUT_PERIODS_SQL}),
really_out AS (
  SELECT DISTINCT p.store_id, p.request_date, o.film_id FROM pairs p JOIN periods o ON o.store_id = p.store_id
    AND o.out_from < p.request_date + INTERVAL 1 DAY AND (o.out_until IS NULL OR o.out_until > p.request_date)),
judged AS (
  SELECT store_id, request_date, film_id, coalesce(r.reported, false) AS reported, o.film_id IS NOT NULL AS was_out,
    (store_id, film_id) IN (SELECT (store_id, film_id) FROM inventory) AS held
  FROM (SELECT *, true AS reported FROM reported) r FULL JOIN really_out o USING (store_id, request_date, film_id))
SELECT p.store_id, p.request_date, count(*) FILTER (reported) AS reported_count,
  count(*) FILTER (reported AND was_out) AS confirmed_count, count(*) FILTER (reported AND NOT held) AS no_copy_count,
  count(*) FILTER (reported AND NOT was_out AND held) AS in_stock_count,
  count(*) FILTER (NOT reported AND was_out) AS missed_count
FROM pairs p LEFT JOIN judged j USING (store_id, request_date) GROUP BY p.store_id, p.request_date"""


def stockout_transfer_options(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """For each period out of stock, the other stores with copies of the film that were idle all through it.

    A copy was idle if its last absence that began before the period's end was over when the period began.
    """
    copies, absences = _copies(inventory), copy_absences(current)
    periods = _stockouts(absences, copies)
    others = copies.select("inventory_id", "film_id", F.col("store_id").alias("from_store_id"))
    asked = (periods.join(others, "film_id").where("store_id != from_store_id")
                    .withColumn("last_moment", F.coalesce(F.col("out_until") - 1, F.lit(FOREVER))))
    away = absences.select("inventory_id", F.col("out_from").alias("away_from"), F.col("out_until").alias("away_until"))
    idle = join_latest_before(asked, away, ["inventory_id"], "last_moment", "away_from").where(
        "match IS NULL OR match.away_until <= out_from")
    period = ["store_id", "film_id", "out_from", "out_until", "copy_count"]
    options = idle.groupBy(*period, "from_store_id").agg(F.count(F.lit(1)).alias("idle_copies"))
    return _as_times(options).select("store_id", "film_id", "out_from", "out_until", "from_store_id", "idle_copies")


STOCKOUT_TRANSFER_OPTIONS_SQL = f"""WITH periods AS ({FILM_STOCKOUT_PERIODS_SQL}),
cur AS ({CURRENT_RENTALS_SQL}),
copies AS (SELECT DISTINCT inventory_id, film_id, store_id FROM inventory)
SELECT p.store_id, p.film_id, p.out_from, p.out_until, c.store_id AS from_store_id, count(*) AS idle_copies
FROM periods p JOIN copies c ON c.film_id = p.film_id AND c.store_id <> p.store_id
WHERE NOT EXISTS (
  SELECT 1 FROM cur r WHERE r.inventory_id = c.inventory_id AND (r.return_date IS NULL OR r.return_date > r.rental_date)
    AND r.rental_date < coalesce(p.out_until, TIMESTAMP '9999-01-01') AND coalesce(r.return_date, TIMESTAMP '9999-01-01') > p.out_from)
GROUP BY ALL"""
