"""What each monthly refresh published: the figures after every run, and what a run changed.

Reports land by the month in their file name, and one refresh runs per such
month. A later file replaces an earlier one of the same hospital and month, so
a published figure can be restated, also for holds, whose hospital depends on
who has dispensed there so far.

Plan shape: the runs are not repeated one by one. Rows are first counted per
(site, month, file), which is all that the replace rule needs; each file then
counts from the run in which it landed until a greater name lands for the same
hospital and month. Only these short lists are spread over the runs, whose
number grows with the months of history and not with the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import distinct_with_null
from rxpulse.operators.audits import FILE_MONTH

G = ("site", "month")


def with_landing(rows: DataFrame) -> DataFrame:
    """Add ``landed``, the month in the file's name; files without one never land."""
    landed = F.regexp_extract("source_file", FILE_MONTH, 1)
    return rows.withColumn("landed", landed).where(F.col("landed") != "")


def winning_spans(files: DataFrame) -> DataFrame:
    """Of one row per (site, month, source_file, landed), those that ever win, with ``until``, the run that replaces them."""
    greater = Window.partitionBy(*G).orderBy(F.desc("source_file")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("until", F.min("landed").over(greater)).where("until is null or landed < until")


def in_runs(spans: DataFrame, runs: list[str]) -> DataFrame:
    """One row per run from ``landed`` up to, but without, ``until``."""
    def valid(run: Column) -> Column:
        return (run >= F.col("landed")) & (F.col("until").isNull() | (run < F.col("until")))

    every = F.array(*map(F.lit, runs)).cast("array<string>")
    return spans.withColumn("run_month", F.explode(F.filter(every, valid)))


def roster_in_runs(staff: DataFrame, runs: list[str]) -> DataFrame:
    """After each run, the employees whom exactly one site's counted dispensing names.

    ``staff`` has one row per (site, month, source_file, landed, emp_key).
    """
    keys = [*G, "source_file", "landed"]
    spans = winning_spans(staff.select(*keys).distinct())
    return (
        in_runs(staff.where("emp_key != ''").join(spans, keys), runs)
        .select("run_month", "emp_key", "site")
        .distinct()
        .groupBy("run_month", "emp_key")
        .agg(F.min("site").alias("site"), F.count(F.lit(1)).alias("sites"))
        .where("sites = 1")
        .drop("sites")
    )


def published_figures(orders: DataFrame, stat: DataFrame, holds: DataFrame, rx: DataFrame, runs: list[str]) -> DataFrame:
    """``value`` of each domain, site and month after each run.

    ``orders`` has one row per (site, month, source_file, landed, emp_key,
    order_id), ``holds`` is counted in ``value`` per (month, source_file,
    landed, emp_key), ``stat`` and ``rx`` per (site, month, source_file, landed).
    """
    keys = [*G, "source_file", "landed"]
    dispensing = orders.groupBy(*keys).agg(distinct_with_null(F.col("order_id")).alias("value"))
    roster = roster_in_runs(orders.select(*keys, "emp_key").distinct(), runs)
    attributed = (
        holds.join(roster, "emp_key")
        .where("landed <= run_month")
        .groupBy("run_month", *G, "source_file")
        .agg(F.sum("value").alias("value"))
        .groupBy("run_month", *G)
        .agg(F.max_by("value", "source_file").alias("value"))
    )
    parts = [(name, in_runs(winning_spans(df), runs)) for name, df in (("dispensing", dispensing), ("stat", stat), ("rx", rx))]
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.select("run_month", F.lit(name).alias("domain"), *G, "value") for name, df in [*parts, ("hold", attributed)]],
    )


def restatements(figures: DataFrame, runs: list[str]) -> DataFrame:
    """Every figure that a run first published or changed, with its ``previous`` value; a missing figure is 0."""
    key = ["domain", *G]
    every = figures.select(*key).distinct().withColumn("run_month", F.explode(F.array(*map(F.lit, runs)).cast("array<string>")))
    so_far = Window.partitionBy(*key).orderBy("run_month")
    zero = F.lit(0).cast("bigint")
    return (
        every.join(figures, [*key, "run_month"], "left")
        .withColumn("value", F.coalesce("value", zero))
        .withColumn("previous", F.coalesce(F.lag("value").over(so_far), zero))
        .where("value != previous")
        .select("run_month", *key, "previous", "value")
    )
