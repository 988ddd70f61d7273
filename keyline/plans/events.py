"""Jobs over user events and orders in time.

Tables: ``events`` (event_id, user_id, ts, event_type), ``orders`` and ``lineitem``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.moments import as_of_join, overlap_join, sessions
from keyline.sources.tables import read_table


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the same user's latest click up to that moment; of clicks at one moment, the largest id."""
    events = read_table(spark, data_dir, "events", ["event_id", "user_id", "ts", "event_type"])
    purchases, clicks = (events.filter(F.col("event_type") == kind).drop("event_type") for kind in ("purchase", "click"))
    credited = as_of_join(purchases, clicks, key="user_id", at="ts", tie="event_id", name="click")
    return credited.select("event_id", "user_id", "ts", F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("click_ts"))


PURCHASE_ATTRIBUTION_SQL = """
WITH c AS (SELECT user_id, ts, max(event_id) AS event_id FROM events WHERE event_type = 'click' AND ts IS NOT NULL GROUP BY user_id, ts)
SELECT p.event_id, p.user_id, p.ts, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts >= c.ts
"""


def _microseconds(moment: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {moment})")


def overlapping_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one customer's orders that were open at the same time, from order date to last shipment."""
    items = read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_shipdate"])
    shipped = items.groupBy("l_orderkey").agg(F.max("l_shipdate").alias("until"))
    orders = read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    spans = orders.join(shipped, orders["o_orderkey"] == shipped["l_orderkey"]).filter("until >= o_orderdate")
    spans = spans.select("o_orderkey", "o_custkey", "o_orderdate", "until", _microseconds("o_orderdate").alias("opened"), _microseconds("until").alias("closed"))
    pairs = overlap_join(spans, spans, key="o_custkey", start="opened", end="closed").filter("left.o_orderkey < right.o_orderkey")
    return pairs.select(
        F.col("left.o_orderkey").alias("order_a"),
        F.col("right.o_orderkey").alias("order_b"),
        F.col("left.o_custkey").alias("custkey"),
        F.greatest("left.o_orderdate", "right.o_orderdate").alias("both_from"),
        F.least("left.until", "right.until").alias("both_until"),
    )


OVERLAPPING_ORDERS_SQL = """
WITH o AS (
    SELECT o_orderkey AS k, o_custkey AS c, o_orderdate AS s, max(l_shipdate) AS e
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey GROUP BY ALL HAVING e >= s
)
SELECT a.k AS order_a, b.k AS order_b, a.c AS custkey, greatest(a.s, b.s) AS both_from, least(a.e, b.e) AS both_until
FROM o a JOIN o b ON a.c = b.c AND a.k < b.k AND a.s <= b.e AND b.s <= a.e
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sessions: runs of events with no more than 30 minutes between them."""
    return sessions(read_table(spark, data_dir, "events", ["user_id", "ts"]), "user_id", "ts")


USER_SESSIONS_SQL = """
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events FROM (
    SELECT user_id, ts, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM (
        SELECT user_id, ts, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS new
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id, session
"""
