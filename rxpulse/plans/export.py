"""Publishing the dashboard document: one compact JSON line per domain, hospital and month.

Each line nests the summary with its ordered lists (employees with their
stores, hold reasons, top physicians and medications) and is stamped with the
refresh time to the minute with its UTC offset. Documents are assembled with
``struct``/``to_json`` from stored tables, so publishing scales with the
number of site-months, not with raw rows; nulls are kept in the output. Each
domain's document has its own shape, so documents are serialised per domain
and the JSON lines are unioned.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import lists
from rxpulse.plans.refresh import SUMMARY_COLUMNS, Store, densified_summary, run_monthly, store_month_axis
from rxpulse.session import is_missing, run_folder

G = ["site", "month"]
#: The headline count of each domain; a hospital-month without it has no data.
HEADLINE = {"dispensing": "orders", "stat": "orders", "hold": "holds", "rx": "items"}


def _ordered(rows: DataFrame, sort_key: list, payload: list, name: str) -> DataFrame:
    return lists._sorted_list(rows, G, sort_key, payload, name)


def _employee_list(store: Store, domain: str) -> DataFrame:
    """Each hospital-month's employees in order, with their stores where the domain has them."""
    emp = store.table(domain, "employees")
    measures = [c for c in emp.columns if c not in (*G, "emp_key", "position")]
    if domain in ("dispensing", "stat"):
        emp = emp.join(lists.store_lists(emp, store.table(domain, "stores")).drop("store_count"), [*G, "emp_key"], "left")
        measures.append("stores")
    payload = [F.col("emp_key").alias("key"), *[F.col(c) for c in measures]]
    return _ordered(emp, [F.col("emp_key" if domain == "stat" else "position")], payload, "employees")


def _domain_lists(store: Store, domain: str) -> list[DataFrame]:
    if domain in ("dispensing", "stat"):
        return [_employee_list(store, domain)]
    if domain == "hold":
        reasons = [F.col("reason"), F.col("count")]
        return [_employee_list(store, domain), _ordered(store.table("hold", "reasons"), [F.col("position")], reasons, "reasons")]
    named_count = [F.col("name"), F.col("count")]
    return [_ordered(store.table("rx", name), [F.col("position")], named_count, name) for name in ("physicians", "medications")]


def domain_contents(store: Store, domain: str, settings: KpiSettings = DEFAULT, axis: DataFrame | None = None) -> DataFrame:
    """(site, month, document) of one domain: the hospital-months it has, or every one on ``axis``."""
    summary = store.table(domain, "summary") if axis is None else densified_summary(store, domain, settings, axis)
    measures = [c for c in summary.columns if c not in G]
    nested = _domain_lists(store, domain)
    joined = reduce(lambda acc, lst: acc.join(lst, G, "left"), nested, summary)
    types = {c: lst.schema[c].dataType for lst in nested for c in lst.columns if c not in G}
    document = F.struct(
        F.struct(*[F.col(c) for c in measures]).alias("summary"),
        *[F.coalesce(F.col(c), F.array().cast(kind)).alias(c) for c, kind in types.items()],
    )
    return joined.select(*G, document.alias("document"))


def time_stamp(refreshed_at: Column | None = None) -> Column:
    """The refresh time (now by default) to the minute, with its UTC offset."""
    return F.date_format(refreshed_at if refreshed_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mmxxx")


def domain_documents(
    store: Store, domain: str, refreshed_at: Column | None = None, settings: KpiSettings = DEFAULT, axis: DataFrame | None = None
) -> DataFrame:
    """(domain, site, month, json) of one domain: the hospital-months it has, or every one on ``axis``."""
    line = F.struct(F.lit(domain).alias("domain"), *G, "document", time_stamp(refreshed_at).alias("last_refresh"))
    return domain_contents(store, domain, settings, axis).select(
        F.lit(domain).alias("domain"), *G, F.to_json(line, {"ignoreNullFields": "false"}).alias("json")
    )


def document_lines(store: Store, refreshed_at: Column | None = None, settings: KpiSettings = DEFAULT) -> DataFrame:
    """(domain, site, month, json) over every hospital and axis month of the store."""
    axis = store_month_axis(store)
    return reduce(DataFrame.unionByName, [domain_documents(store, d, refreshed_at, settings, axis) for d in SUMMARY_COLUMNS])


VERSIONS = "number long, folder string"


def _versions(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS).parquet(f"{out}/versions")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], VERSIONS)


def export_json(store: Store, out: str, refreshed_at: Column | None = None, settings: KpiSettings = DEFAULT) -> str:
    """Publish the documents under ``out`` as a new version (text files, one document per line); returns ``out``.

    Each version has its own folder. It counts from the moment its entry, a
    single file, appears in the list of versions, so readers never see a part
    of it, and a publication that stopped before changes nothing.
    """
    spark, folder = store.spark, uuid.uuid4().hex
    document_lines(store, refreshed_at, settings).select("json").write.text(f"{out}/{folder}")
    number = (_versions(spark, out).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{out}/versions")
    return out


def published_documents(spark: SparkSession, out: str) -> DataFrame:
    """The documents (``json``) of the last complete version under ``out``."""
    last = _versions(spark, out).agg(F.max_by("folder", "number")).first()[0]
    return spark.read.schema("json string").text(f"{out}/{last}") if last else spark.createDataFrame([], "json string")


def dashboard_export(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Run the whole refresh into a fresh store, publish the documents, and return the published lines."""
    root = run_folder(spark, "dashboard")
    store = run_monthly(spark, folder, f"{root}/store", settings)
    out = export_json(store, f"{root}/documents", settings=settings)
    return published_documents(spark, out)


def monthly_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, store_root: str | None = None) -> DataFrame:
    """Whole refresh: stores every domain, publishes the documents and returns the headline counts.

    One row per (domain, site, axis month). The documents are under ``documents`` in the store's folder.
    """
    store = run_monthly(spark, folder, store_root or run_folder(spark, "store"), settings)
    export_json(store, f"{store.root}/documents", settings=settings)
    axis = store_month_axis(store)
    parts = [
        densified_summary(store, d, settings, axis).select(
            F.lit(d).alias("domain"), *G, F.col(HEADLINE[d]).cast("bigint").alias("primary")
        )
        for d in SUMMARY_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
