"""Carrying history on from a dashboard document when the reports behind it are gone.

A dashboard document is one JSON object that nests every domain's figures by
hospital and month. ``take_over`` turns it back into stored tables, so that the
ordinary refresh can run on top: months with new reports are replaced whole,
all others keep their published figures, and new holds are attributed by
everyone who has dispensed in either.

The document is read by one task, which its kind allows: it holds summaries
and ordered lists, never report rows, and a browser loads it whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.plans.export import HEADLINE, domain_contents, time_stamp
from rxpulse.plans.refresh import SUMMARY_COLUMNS, Store, run_monthly, summary_schema
from rxpulse.session import stage_once
from rxpulse.sources.tables import ReportTables

G = ["site", "month"]
#: The run that taken-over partitions name as theirs.
FROM_DOCUMENT = "document"

STORES = "stores array<struct<store string, orders bigint, patients bigint, share double>>"
NAMED_COUNTS = "name string, count bigint"
#: What the entries of each list of a hospital and month hold.
LISTS = {
    "dispensing": {
        "employees": "key string, name string, patients bigint, orders bigint, dispensed bigint, not_dispensed bigint, "
        f"completion double, store_count bigint, workload_index double, performance_index double, {STORES}"
    },
    "stat": {
        "employees": "key string, name string, orders bigint, within bigint, over bigint, compliance double, avg double, "
        f"median double, {STORES}"
    },
    "hold": {"employees": "key string, name string, holds bigint", "reasons": "reason string, count bigint"},
    "rx": {"physicians": NAMED_COUNTS, "medications": NAMED_COUNTS},
}


def write_document(store: Store, out: str, refreshed_at: Column | None = None, settings: KpiSettings = DEFAULT) -> str:
    """Write all hospital-months that have data as one nested JSON document into the new folder ``out``; returns ``out``."""

    def part(domain: str) -> DataFrame:
        months = domain_contents(store, domain, settings).groupBy("site").agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "document")))).alias("months")
        )
        sites = months.agg(F.map_from_entries(F.collect_list(F.struct("site", "months"))).alias(domain))
        return sites.select(F.to_json(F.struct(domain), {"ignoreNullFields": "false"}).alias("json"))

    stamp = store.spark.range(1).select(F.to_json(F.struct(F.struct(time_stamp(refreshed_at).alias("last_refresh")).alias("meta"))).alias("json"))
    members = reduce(DataFrame.unionByName, [*map(part, SUMMARY_COLUMNS), stamp]).select(F.expr("substring(json, 2, length(json) - 2)").alias("json"))
    members.agg(F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list("json")), ","), F.lit("}"))).write.text(out)
    return out


def read_document(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Per domain, (site, month, summary, and its lists) of the document at ``path``.

    ``names`` tells which domains the document calls otherwise. Measures may
    stand in a ``summary`` or beside the lists. Months that only fill a gap
    with zeros are left out.
    """
    called = {domain: (names or {}).get(domain, domain) for domain in SUMMARY_COLUMNS}

    def content(domain: str) -> str:
        lists = ", ".join(f"{name} array<struct<{entry}>>" for name, entry in LISTS[domain].items())
        return f"struct<summary struct<{summary_schema(domain)}>, {summary_schema(domain)}, {lists}>"

    schema = ", ".join(f"`{called[d]}` map<string, map<string, {content(d)}>>" for d in called)
    document = stage_once(spark.read.schema(schema).option("mode", "FAILFAST").json(path, multiLine=True), "taken-over-document")
    found = {}
    for domain, measures in SUMMARY_COLUMNS.items():
        sites = document.select(F.explode(F.col(f"`{called[domain]}`")).alias("site", "months"))
        months = sites.select("site", F.explode("months").alias("month", "content"))
        summary = F.coalesce("content.summary", F.struct(*[F.col(f"content.{c}") for c in measures])).alias("summary")
        rows = months.select(*G, summary, *[f"content.{name}" for name in LISTS[domain]])
        found[domain] = rows.where(F.col(f"summary.{HEADLINE[domain]}") > 0)
    return found


def _detail_tables(domain: str, months: DataFrame) -> dict[str, DataFrame]:
    """The stored detail tables that the lists of a domain stand for."""
    tables = {}
    for name in LISTS[domain]:
        entries = months.select(*G, F.posexplode(name).alias("place", "entry")).select(*G, (F.col("place") + 1).alias("position"), "entry.*")
        if "key" in entries.columns:
            entries = entries.withColumnRenamed("key", "emp_key")
        if "stores" in entries.columns:
            stores = entries.select(*G, "emp_key", F.explode("stores").alias("store")).select(*G, "emp_key", "store.*")
            tables["stores"] = stores.drop("patients") if domain == "stat" else stores
            entries = entries.drop("stores")
        tables[name] = entries.drop("position") if domain == "stat" else entries
    return tables


def take_over(store: Store, path: str, names: dict[str, str] | None = None) -> None:
    """Store every hospital-month of the document at ``path``, details before summaries."""
    for domain, months in read_document(store.spark, path, names).items():
        for table, rows in _detail_tables(domain, months).items():
            store.write(domain, table, rows, FROM_DOCUMENT)
        store.write(domain, "summary", months.select(*G, "summary.*"), FROM_DOCUMENT)


def refresh_document(
    document: str, tables: ReportTables, root: str, settings: KpiSettings = DEFAULT, names: dict[str, str] | None = None
) -> Store:
    """Refresh on top of a document: its months and those of ``tables`` in a new store, and as a document in ``root``."""
    take_over(Store(tables.spark, f"{root}/store"), document, names)
    store = run_monthly(tables.spark, tables.folder, f"{root}/store", settings, tables)
    write_document(store, f"{root}/document", settings=settings)
    return store


def stored_months(store: Store) -> DataFrame:
    """Each stored domain, hospital and month: its headline count, how many employees it lists, and where it comes from."""
    parts = []
    for domain, headline in HEADLINE.items():
        summary = store.summary(domain)
        if summary is None:
            continue
        origin = F.when(F.col("run_id") == FROM_DOCUMENT, "document").otherwise("refresh").alias("origin")
        months = summary.select(*G, F.col(headline).alias("value"), origin)
        if domain == "rx":
            months = months.withColumn("employees", F.lit(None).cast("bigint"))
        else:
            listed = store.table(domain, "employees").groupBy(*G).agg(F.count(F.lit(1)).alias("employees"))
            months = months.join(listed, G, "left").withColumn("employees", F.coalesce("employees", F.lit(0).cast("bigint")))
        parts.append(months.select(F.lit(domain).alias("domain"), *G, "value", "employees", "origin"))
    if not parts:
        return store.spark.createDataFrame([], "domain string, site string, month string, value bigint, employees bigint, origin string")
    return reduce(DataFrame.unionByName, parts)
