"""Where holds of shared staff belong, and how busy stores were when urgent orders came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import duration_minutes, normalize_key, r1_scaled, strip_ws, usable_minutes
from rxpulse.functions.dates import event_date, event_seconds
from rxpulse.operators.cleaning import CLEAN_REPORT_ROWS_SQL, sql_key, sql_kind, sql_minutes, sql_site, sql_strip, sql_time
from rxpulse.sources.routing import with_route

DAY = 86400


def duty_days(dispensing: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per employee and day with dispensed lines: the hospital with most of their orders, null when several have as many."""
    routed = with_route(dispensing, settings).where("kind = 'dispensing' AND site IS NOT NULL")
    lines = routed.select(normalize_key(F.col("employee")).alias("emp_key"), event_date(F.col("event_time")).alias("duty_date"), "site", "order_id")
    per_site = lines.where("duty_date IS NOT NULL").distinct().groupBy("emp_key", "duty_date", "site").agg(F.count(F.lit(1)).alias("orders"))
    most = per_site.groupBy("emp_key", "duty_date", "orders").agg(F.min("site").alias("site"), F.count(F.lit(1)).alias("sites"))
    return most.groupBy("emp_key", "duty_date").agg(
        F.max_by(F.struct(F.when(F.col("sites") == 1, F.col("site")).alias("site")), "orders")["site"].alias("site")
    )


def shared_hold_recovery(holds: DataFrame, duty: DataFrame) -> DataFrame:
    """Each shared hold with the hospital where its employee dispensed last before it.

    The last duty day is looked up once for each employee and day with holds, in
    the sorted list of the employee's duty days, which grows with the calendar
    and not with the rows.
    """
    keys = ["emp_key", "event_day"]
    asked = holds.select(*keys).distinct()
    days = duty.join(asked.select("emp_key").distinct(), "emp_key", "left_semi").groupBy("emp_key").agg(
        F.sort_array(F.collect_list(F.struct("duty_date", "site"))).alias("days")
    )
    before = F.filter("days", lambda d: d["duty_date"] <= F.col("event_day"))
    last = asked.join(days, "emp_key").select(*keys, F.try_element_at(before, F.lit(-1)).alias("last"))
    status = F.when(F.col("last").isNull(), "no_duty").when(F.col("last.site").isNull(), "tied").otherwise("recovered")
    return holds.join(last, keys, "left").select("row_no", "emp_key", "last.duty_date", "last.site", status.alias("status"))


def stat_queue_load(stat: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Turnaround compliance by the number of earlier urgent orders that the store still had open.

    An order adds one to its store's queue after it came in, until it is done.
    Changes are summed up over days first and then within each day, so no task
    needs all orders of a store.
    """
    content = [c for c in stat.columns if c not in ("row_no", "source_file")]
    routed = with_route(stat, settings).where("kind = 'stat' AND site IS NOT NULL").select("site", *content).distinct()
    orders = routed.select(
        "site",
        F.coalesce(strip_ws(F.col("store")), F.lit("")).alias("store"),
        event_seconds(F.col("event_time")).alias("at"),
        duration_minutes(F.col("duration"), F.col("duration_kind")).alias("minutes"),
    ).where(F.col("at").isNotNull() & usable_minutes(F.col("minutes")))
    seconds = F.floor(F.col("minutes") * 60 + 0.5)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    late = (F.col("minutes") > settings.stat_limit_minutes).cast("long")
    lasting = F.when(seconds > 0, one).otherwise(zero)
    came = F.struct(F.col("at"), one.alias("orders"), late.alias("over"), lasting.alias("opened"), zero.alias("closed"))
    done = F.struct((F.col("at") + seconds).alias("at"), zero.alias("orders"), zero.alias("over"), zero.alias("opened"), lasting.alias("closed"))
    store = ["site", "store"]
    numbers = ["orders", "over", "opened", "closed"]
    moments = (
        orders.select(*store, F.explode(F.array(came, done)).alias("e"))
        .groupBy(*store, F.col("e.at").alias("at"))
        .agg(*[F.sum(f"e.{c}").alias(c) for c in numbers])
        .withColumn("day", F.floor(F.col("at") / DAY))
    )
    earlier = Window.partitionBy(*store).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*store, "day").agg(F.sum(F.col("opened") - F.col("closed")).alias("net")).select(
        *store, "day", F.coalesce(F.sum("net").over(earlier), zero).alias("carried")
    )
    today = Window.partitionBy(*store, "day").orderBy("at")
    opened = F.coalesce(F.sum("opened").over(today.rowsBetween(Window.unboundedPreceding, -1)), zero)
    closed = F.sum("closed").over(today.rowsBetween(Window.unboundedPreceding, 0))
    queued = moments.withColumn("waiting", opened - closed).join(carried, [*store, "day"]).where("orders > 0")
    within = F.col("orders") - F.col("over")
    return (
        queued.groupBy(*store, (F.col("carried") + F.col("waiting")).alias("queue"))
        .agg(F.sum("orders").alias("orders"), F.sum("over").alias("over"))
        .withColumn("compliance", F.coalesce(r1_scaled(F.lit(100.0) * F.try_divide(within, F.col("orders"))), F.lit(0.0)))
    )


# Reference SQL (DuckDB) over the report views.

SHARED_HOLD_RECOVERY_SQL = CLEAN_REPORT_ROWS_SQL + f""",
duty AS (
  SELECT emp_key, duty_date, site, count(*) AS n FROM (
    SELECT DISTINCT {sql_key('employee')} AS emp_key, CAST({sql_time('event_time')} AS DATE) AS duty_date,
           {sql_site('source_file')} AS site, order_id
    FROM dispense_rows WHERE {sql_kind('source_file')} = 'dispensing')
  WHERE duty_date IS NOT NULL GROUP BY ALL
),
home AS (
  SELECT emp_key, duty_date, CASE WHEN count(*) = 1 THEN min(site) END AS site
  FROM (SELECT * FROM duty QUALIFY n = max(n) OVER (PARTITION BY emp_key, duty_date)) GROUP BY ALL
),
shared AS (
  SELECT row_no, emp_key, CAST({sql_time('hold_rows.event_time')} AS DATE) AS day
  FROM h_attr JOIN hold_rows USING (row_no) WHERE status = 'shared'
)
SELECT row_no, shared.emp_key, duty_date, site,
       CASE WHEN duty_date IS NULL THEN 'no_duty' WHEN site IS NULL THEN 'tied' ELSE 'recovered' END AS status
FROM shared ASOF LEFT JOIN home ON shared.emp_key = home.emp_key AND shared.day >= home.duty_date
"""

STAT_QUEUE_LOAD_SQL = f"""
WITH orders AS (
  SELECT row_number() OVER () AS id, site, coalesce({sql_strip('store')}, '') AS store, epoch({sql_time('event_time')}) AS came,
         epoch({sql_time('event_time')}) + floor(minutes * 60 + 0.5) AS done, minutes
  FROM (SELECT DISTINCT * EXCLUDE (row_no, source_file), {sql_site('source_file')} AS site, {sql_minutes()} AS minutes
        FROM stat_orders WHERE {sql_kind('source_file')} = 'stat')
  WHERE {sql_time('event_time')} IS NOT NULL AND contains(event_time, ':') AND minutes >= 0 AND isfinite(minutes)
),
queues AS (
  SELECT a.id, a.site, a.store, a.minutes, count(b.id) AS queue
  FROM orders a LEFT JOIN orders b ON a.site = b.site AND a.store = b.store AND b.came < a.came AND b.done > a.came
  GROUP BY ALL
)
SELECT site, store, queue, count(*) AS orders, count_if(minutes > 30)::BIGINT AS over,
       round_even(100.0::DOUBLE * (count(*) FILTER (WHERE minutes <= 30) / count(*)) * 10, 0) / 10 AS compliance
FROM queues GROUP BY site, store, queue
"""
