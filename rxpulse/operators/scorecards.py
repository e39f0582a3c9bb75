"""Monthly staff scorecards: track scores, supervisor ratings and the role-weighted final score.

The scoring model is a configuration of weights (``KpiSettings``):

* Regular staff: dispensing performance 70 and STAT compliance 30; STAT is
  dropped (score = performance index) under 10 urgent orders. Holds are a
  quality indicator only and never lower the score.
* Inventory staff: stock movements handled, indexed to the busiest inventory
  employee of the hospital and month.
* Clinical staff: interventions 40, acceptance 35 and reviews 25, volumes
  indexed only among clinical staff; the score is the weighted mean of the
  parts that exist.
* Supervisor ratings: weighted mean of valid 1-5 criteria on a 0-100 scale.
* Final: operational activity and administrative rating split by role
  (Staff 100/0, Supervisor 50/50, Manager 60/40); Management takes the mean
  of whichever track scores exist.

Plan shape: activity and evaluation tables are aggregated per (site, month,
employee) with partial aggregation; the staff directory is bounded by head
count and joins the aggregates, never the raw rows' shuffle keys. Peer
maxima are windows over employee-month rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import count_true, month_of_timestamp, r1, strip_ws

G = ("site", "month")


def staff_activity_monthly(activity: DataFrame) -> DataFrame:
    return (
        activity.select(
            "site",
            month_of_timestamp(F.col("event_time")).alias("month"),
            "employee_id",
            F.lower(strip_ws(F.col("activity"))).alias("activity"),
            "accepted",
        )
        .groupBy(*G, "employee_id", "activity")
        .agg(F.count(F.lit(1)).alias("events"), count_true(F.col("accepted")).alias("accepted"))
    )


def _track_ids(staff: DataFrame, track: str) -> DataFrame:
    return staff.where(F.col("track") == track).select("employee_id").distinct()


def regular_staff_score(
    dispensing_employees: DataFrame, stat_employees: DataFrame, staff: DataFrame, settings: KpiSettings = DEFAULT
) -> DataFrame:
    regular = staff.where(F.col("track") == "Regular Staff").select("emp_key").distinct()
    stat = stat_employees.select(*G, "emp_key", F.col("orders").alias("stat_orders"), "compliance")
    blended = (
        F.lit(settings.dispensing_weight) * F.col("performance_index") + F.lit(settings.stat_weight) * F.col("compliance")
    ) / F.lit(settings.dispensing_weight + settings.stat_weight)
    return (
        dispensing_employees.join(regular, "emp_key", "left_semi")
        .select(*G, "emp_key", "performance_index")
        .join(stat, [*G, "emp_key"], "left")
        .withColumn("stat_orders", F.coalesce(F.col("stat_orders"), F.lit(0)).cast("bigint"))
        .withColumn(
            "score",
            F.when(F.col("stat_orders") >= settings.stat_min_orders, blended).otherwise(F.col("performance_index")),
        )
        .select(*G, "emp_key", "performance_index", "stat_orders", "compliance", "score")
    )


def weight_faults(weights: dict[str, tuple[float, float, float]]) -> dict[str, float]:
    """The totals of the settings that can't be applied: those with a negative weight or a total other than 100."""
    return {name: sum(w) for name, w in weights.items() if min(w) < 0 or abs(sum(w) - 100) > 1e-9}


def weighted_staff_scores(
    regular: DataFrame,
    dispensing_employees: DataFrame,
    hold_employees: DataFrame,
    weights: dict[str, tuple[float, float, float]],
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """Regular staff scored under each valid setting of (dispensing, hold, stat) weights.

    The hold part falls from 100 to 0 as holds approach the number of orders.
    With too few urgent orders the other two parts share the whole weight;
    the score is null where they have none.
    """
    faults = weight_faults(weights)
    valid = [F.struct(F.lit(n).alias("setting"), *[F.lit(float(x)).alias(c) for c, x in zip("dhs", w)]) for n, w in weights.items() if n not in faults]
    chosen = F.array(*valid) if valid else F.array().cast("array<struct<setting:string,d:double,h:double,s:double>>")
    key = [*G, "emp_key"]
    share = F.coalesce(F.col("holds"), F.lit(0)) / F.col("orders")
    base = F.col("d") * F.col("performance_index") + F.col("h") * F.col("hold_score")
    return (
        regular.join(dispensing_employees.select(*key, "orders"), key)
        .join(hold_employees.select(*key, "holds"), key, "left")
        .withColumn("hold_score", 100.0 * (1.0 - F.least(F.lit(1.0), share)))
        .select("*", F.inline(chosen))
        .withColumn(
            "score",
            F.when(F.col("stat_orders") >= settings.stat_min_orders, (base + F.col("s") * F.col("compliance")) / 100.0).otherwise(
                F.try_divide(base, F.col("d") + F.col("h"))
            ),
        )
        .select("setting", *key, "hold_score", "score")
    )


def _activity_rows(activity: DataFrame, staff: DataFrame, track: str, kinds: tuple[str, ...]) -> DataFrame:
    return (
        activity.select(
            "site",
            month_of_timestamp(F.col("event_time")).alias("month"),
            "employee_id",
            F.lower(strip_ws(F.col("activity"))).alias("activity"),
            "accepted",
        )
        .where(F.col("activity").isin(*kinds))
        .join(_track_ids(staff, track), "employee_id", "left_semi")
    )


def inventory_track_score(activity: DataFrame, staff: DataFrame) -> DataFrame:
    peers = Window.partitionBy(*G)
    return (
        _activity_rows(activity, staff, "Inventory", ("movement",))
        .groupBy(*G, "employee_id")
        .agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("score", r1(F.lit(100.0) * F.col("requests") / F.max("requests").over(peers)))
    )


def clinical_track_score(activity: DataFrame, staff: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    peers = Window.partitionBy(*G)
    a = F.col("activity")
    counts = (
        _activity_rows(activity, staff, "Clinical", ("intervention", "review"))
        .groupBy(*G, "employee_id")
        .agg(
            count_true(a == "intervention").alias("interventions"),
            count_true((a == "intervention") & F.col("accepted")).alias("accepted"),
            count_true(a == "review").alias("reviews"),
        )
    )

    def indexed(c: str) -> F.Column:
        top = F.max(c).over(peers)
        return F.when(top > 0, F.lit(100.0) * F.col(c) / top)

    scored = (
        counts.withColumn("intervention_index", indexed("interventions"))
        .withColumn(
            "acceptance", F.when(F.col("interventions") > 0, F.lit(100.0) * F.col("accepted") / F.col("interventions"))
        )
        .withColumn("review_index", indexed("reviews"))
    )
    parts = list(zip(("intervention_index", "acceptance", "review_index"), settings.clinical_weights))
    num = reduce(lambda x, y: x + y, [F.coalesce(F.lit(w) * F.col(c), F.lit(0.0)) for c, w in parts])
    den = reduce(lambda x, y: x + y, [F.when(F.col(c).isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for c, w in parts])
    return scored.withColumn("score", F.when(den > 0, num / den))


def _evaluation_month(month: F.Column) -> F.Column:
    m = strip_ws(month)
    dash = r"^(\d{4})-(\d{1,2})$"
    slash = r"^(\d{1,2})/(\d{4})$"

    def fmt(y: F.Column, mm: F.Column) -> F.Column:
        return F.when(mm.between(1, 12), F.concat(y, F.lit("-"), F.lpad(mm.cast("string"), 2, "0")))

    return F.when(
        m.rlike(dash), fmt(F.regexp_extract(m, dash, 1), F.regexp_extract(m, dash, 2).try_cast("int"))
    ).when(m.rlike(slash), fmt(F.regexp_extract(m, slash, 2), F.regexp_extract(m, slash, 1).try_cast("int")))


def classified_evaluations(evals: DataFrame) -> DataFrame:
    """Every evaluation row with its normalised month and category, and why it is invalid (null when valid)."""
    category = F.lower(strip_ws(F.col("category")))
    out = evals.withColumn("month_key", _evaluation_month(F.col("month"))).withColumn(
        "category_key",
        F.when(category == "operational", F.lit("Operational")).when(
            category == "administrative", F.lit("Administrative")
        ),
    )
    reason = (
        F.when(F.col("category_key").isNull(), F.lit("bad_category"))
        .when(F.col("weight").isNull() | ~(F.col("weight") > 0), F.lit("bad_weight"))
        .when(F.col("score_1_to_5").isNull() | ~F.col("score_1_to_5").between(1, 5), F.lit("bad_score"))
        .when(F.col("month_key").isNull(), F.lit("bad_month"))
    )
    return out.withColumn("invalid_reason", reason)


def manual_evaluation_score(evals: DataFrame) -> DataFrame:
    valid = classified_evaluations(evals).where(F.col("invalid_reason").isNull())
    return (
        valid.groupBy("employee_id", F.col("month_key").alias("month"), F.col("category_key").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("criteria"),
            F.sum(F.col("weight") * F.col("score_1_to_5")).alias("ws"),
            F.sum("weight").alias("w"),
        )
        .select("employee_id", "month", "category", "criteria", (F.lit(20.0) * F.col("ws") / F.col("w")).alias("score"))
    )


def invalid_evaluations(evals: DataFrame) -> DataFrame:
    """Evaluation rows left out of the rating, with the first reason."""
    return classified_evaluations(evals).where(F.col("invalid_reason").isNotNull()).select(
        "eval_id", "employee_id", "month", "category", F.col("invalid_reason").alias("reason")
    )


def role_weighted_score(
    staff: DataFrame,
    regular: DataFrame,
    inventory: DataFrame,
    clinical: DataFrame,
    manual: DataFrame,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    ids = staff.select("employee_id", "emp_key", "role", "track")

    def per_site_mean(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "month").agg(F.avg("score").alias("s"))

    reg = ids.select("employee_id", "emp_key").join(per_site_mean(regular, "emp_key"), "emp_key").select(
        "employee_id", "month", F.col("s").alias("regular")
    )
    inv = per_site_mean(inventory, "employee_id").withColumnRenamed("s", "inventory")
    cli = per_site_mean(clinical, "employee_id").withColumnRenamed("s", "clinical")
    admin = manual.where(F.col("category") == "Administrative").select(
        "employee_id", "month", F.col("score").alias("admin")
    )
    months = reduce(
        lambda a, b: a.unionByName(b),
        [d.select("employee_id", "month") for d in (reg, inv, cli, admin)],
    ).distinct()
    wide = (
        months.join(ids, "employee_id")
        .join(reg, ["employee_id", "month"], "left")
        .join(inv, ["employee_id", "month"], "left")
        .join(cli, ["employee_id", "month"], "left")
        .join(admin, ["employee_id", "month"], "left")
    )
    tracks = ("regular", "inventory", "clinical")
    present = reduce(lambda x, y: x + y, [F.col(t).isNotNull().cast("int") for t in tracks])
    total = reduce(lambda x, y: x + y, [F.coalesce(F.col(t), F.lit(0.0)) for t in tracks])
    activity = (
        F.when(F.col("track") == "Regular Staff", F.col("regular"))
        .when(F.col("track") == "Inventory", F.col("inventory"))
        .when(F.col("track") == "Clinical", F.col("clinical"))
        .when(F.col("track") == "Management", F.when(present > 0, total / present))
    )
    final = None
    for role, (w_ops, w_admin) in settings.role_weights.items():
        terms = []
        if w_ops:
            terms.append(F.lit(w_ops / 100.0) * F.col("activity"))
        if w_admin:
            terms.append(F.lit(w_admin / 100.0) * F.col("admin"))
        value = reduce(lambda x, y: x + y, terms) if terms else F.lit(None).cast("double")
        final = F.when(F.col("role") == role, value) if final is None else final.when(F.col("role") == role, value)
    return (
        wide.withColumn("activity", activity)
        .withColumn("final", final)
        .where(F.col("activity").isNotNull() | F.col("admin").isNotNull())
        .select("employee_id", "month", "role", "track", "activity", "admin", "final")
    )
