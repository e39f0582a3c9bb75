"""Data-quality audits of landed reports: what the KPI jobs count, set aside or collapse.

These answer the questions a data team asks before trusting a month: which
files won, which rows were repeated or re-sent, which rows arrived late or
could not be read, how names collapse into keys, and which stock rows or
medications the availability check cannot use.

Plan shape: every audit is a grouped aggregate (partial aggregation before
the shuffle) or a join against an aggregate of bounded size (one row per file,
per code or per key); nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import (
    distinct_with_null,
    duration_minutes,
    event_month,
    is_dispensed,
    normalize_key,
    read_number,
    strip_ws,
    usable_minutes,
)
from rxpulse.operators.cleaning import CLEAN_REPORT_ROWS_SQL, first_value
from rxpulse.operators.prescriptions import current_med_map, current_stock, physician_rules
from rxpulse.sources.routing import with_route

COPY_NAME = r"^(.*) \(1\)(\.[^.]*)$"
FILE_MONTH = r"(\d{4}-\d{2})"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dispensed_status_flags(dispensing: DataFrame) -> DataFrame:
    return dispensing.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status", is_dispensed(F.col("status")).alias("is_dispensed"), "rows"
    )


def employee_name_variants(frames: list[DataFrame]) -> DataFrame:
    spellings = _union([f.select("employee") for f in frames])
    return (
        spellings.groupBy("employee")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(normalize_key(F.col("employee")).alias("emp_key"), "employee", "rows")
    )


def employee_display_names(rows_by_domain: dict[str, DataFrame]) -> DataFrame:
    """First raw spelling (least row_no), trimmed, per (domain, site, month, emp_key)."""
    parts = [
        first_value(rows.where(F.col("emp_key") != ""), ("site", "month", "emp_key"), "employee", "row_no", "raw")
        .select(F.lit(domain).alias("domain"), "site", "month", "emp_key", strip_ws(F.col("raw")).alias("name"))
        for domain, rows in rows_by_domain.items()
    ]
    return _union(parts)


def duplicate_report_rows(raw_by_domain: dict[str, DataFrame]) -> DataFrame:
    """Groups of rows equal in every column but row_no (nulls equal), two or more per group."""
    parts = []
    for domain, raw in raw_by_domain.items():
        content = [c for c in raw.columns if c != "row_no"]
        parts.append(
            raw.groupBy(*content)
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(domain).alias("domain"), "first_row_no", "source_file", "copies")
        )
    return _union(parts)


def resent_files(raw_by_domain: dict[str, DataFrame]) -> DataFrame:
    """Each 'name (1).ext' copy whose original 'name.ext' landed too, and whether both hold the same rows.

    The multiset comparison tags copy rows +1 and original rows -1 under the
    copy's name and sums per distinct row content: the files are identical
    exactly when every sum is zero. Only rows of the two files of a pair are
    shuffled, keyed on their content.
    """
    parts = []
    for domain, raw in raw_by_domain.items():
        content = [c for c in raw.columns if c not in ("row_no", "source_file")]
        files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        copies = files.where(F.col("source_file").rlike(COPY_NAME)).withColumn(
            "original", F.regexp_replace(F.col("source_file"), COPY_NAME, "$1$2")
        )
        originals = files.select(F.col("source_file").alias("original"), F.col("rows").alias("original_rows"))
        pairs = copies.join(originals, "original")
        copy_rows = raw.join(pairs.select("source_file"), "source_file", "left_semi").select(
            F.col("source_file").alias("copy"), *content, F.lit(1).alias("tag")
        )
        original_rows = raw.join(
            pairs.select(F.col("original").alias("source_file"), F.col("source_file").alias("copy")), "source_file"
        ).select("copy", *content, F.lit(-1).alias("tag"))
        balance = (
            copy_rows.unionByName(original_rows)
            .groupBy("copy", *content)
            .agg(F.sum("tag").alias("net"))
            .groupBy("copy")
            .agg(F.max(F.abs(F.col("net"))).alias("worst"))
        )
        parts.append(
            pairs.join(balance, pairs["source_file"] == balance["copy"], "left").select(
                F.lit(domain).alias("domain"),
                "source_file",
                "original",
                "rows",
                "original_rows",
                (F.coalesce(F.col("worst"), F.lit(0)) == 0).alias("identical"),
            )
        )
    return _union(parts)


def late_month_rows(raw_by_domain: dict[str, DataFrame]) -> DataFrame:
    """Rows whose event month differs from the yyyy-MM in their file name."""
    parts = [
        raw.select(
            F.lit(domain).alias("domain"),
            F.regexp_extract(F.col("source_file"), FILE_MONTH, 1).alias("file_month"),
            event_month(F.col("event_time")).alias("month"),
        )
        for domain, raw in raw_by_domain.items()
    ]
    return (
        _union(parts)
        .where((F.col("file_month") != "") & F.col("month").isNotNull() & (F.col("month") != F.col("file_month")))
        .groupBy("domain", "file_month", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def report_row_quarantine(raw_by_domain: dict[str, DataFrame], settings: KpiSettings = DEFAULT) -> DataFrame:
    """Rows the KPI jobs cannot use, with the first reason: unrouted, bad_time, bad_duration."""
    parts = []
    for domain, raw in raw_by_domain.items():
        routed = with_route(raw, settings)
        month = event_month(F.col("event_time"))
        needs_site = domain in ("dispensing", "stat")
        routed_ok = F.coalesce(F.col("kind") == domain, F.lit(False))
        if needs_site:
            routed_ok = routed_ok & F.col("site").isNotNull()
        reason = F.when(~routed_ok, F.lit("unrouted")).when(month.isNull(), F.lit("bad_time"))
        if domain == "stat":
            reason = reason.when(
                ~usable_minutes(duration_minutes(F.col("duration"), F.col("duration_kind"))), F.lit("bad_duration")
            )
        parts.append(
            routed.select(F.lit(domain).alias("domain"), "row_no", "source_file", reason.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    return _union(parts)


def latest_file_per_partition(files: DataFrame) -> DataFrame:
    """Per (domain, site, month): winning file, competing files, rows kept and dropped, from the file catalogue."""
    return (
        files.groupBy("domain", "site", "month")
        .agg(
            F.max("source_file").alias("winner"),
            F.count(F.lit(1)).alias("files"),
            F.max_by("rows", "source_file").alias("winner_rows"),
            F.sum("rows").alias("all_rows"),
        )
        .withColumn("dropped_rows", F.col("all_rows") - F.col("winner_rows"))
        .drop("all_rows")
    )


def late_file_losses(candidates: dict[str, DataFrame], records: dict[str, str]) -> DataFrame:
    """Records of all files and of the winning one per (domain, site, month), and the file that holds the most.

    ``candidates`` are the usable rows of all files by domain, ``records`` names
    the column that tells a domain's records apart; null is one record.
    """
    keys = ["domain", "site", "month"]
    held = _union([
        rows.select(F.lit(domain).alias("domain"), "site", "month", "source_file", F.col(records[domain]).alias("record")).distinct()
        for domain, rows in candidates.items()
    ])
    reported = held.drop("source_file").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("reported"))
    files = held.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("records"))
    best = files.groupBy(*keys).agg(
        F.max_by("records", "source_file").alias("published"),
        F.max(F.struct("records", "source_file"))["source_file"].alias("fullest_file"),
    )
    lost = (F.col("reported") - F.col("published")).alias("lost")
    return reported.join(best, keys).select(*keys, "reported", "published", lost, "fullest_file")


def stock_quantity_issues(stock: DataFrame) -> DataFrame:
    """Stock rows the availability check cannot use as given, with the first reason that applies."""
    code = strip_ws(F.col("code"))

    def parsed(c: str):
        return read_number(strip_ws(F.col(c)))

    def finite(c: str):
        v = parsed(c)
        return F.coalesce(F.abs(v) <= F.lit(1.7976931348623157e308), F.lit(False))

    later = Window.partitionBy("code_key")
    with_code = stock.withColumn("code_key", code)
    reason = (
        F.when(F.col("code_key").isNull() | (F.col("code_key") == ""), F.lit("no_code"))
        .when(~finite("lc_qty") | ~finite("mosool_qty"), F.lit("bad_quantity"))
        .when((parsed("lc_qty") < 0) | (parsed("mosool_qty") < 0), F.lit("negative_quantity"))
        .when(F.col("row_no") < F.max("row_no").over(later), F.lit("superseded"))
    )
    return with_code.select("row_no", F.col("code_key").alias("code"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def unmapped_medications(items: DataFrame, med_map: DataFrame, stock: DataFrame) -> DataFrame:
    """Medications whose items cannot be matched to stock: no mapping, empty code or code not in stock."""
    keyed = items.withColumn("med_key", normalize_key(F.col("medication")))
    mapping = current_med_map(med_map).withColumn("mapped", F.lit(True))
    codes = current_stock(stock).select(F.col("code").alias("stock_code"))
    joined = keyed.join(mapping, "med_key", "left").join(codes, F.col("code") == F.col("stock_code"), "left")
    reason = (
        F.when(F.col("mapped").isNull(), F.lit("no_mapping"))
        .when(F.col("code").isNull() | (F.col("code") == ""), F.lit("empty_code"))
        .when(F.col("stock_code").isNull(), F.lit("code_not_in_stock"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("med_key", "reason")
        .agg(F.count(F.lit(1)).alias("items"), distinct_with_null(F.col("medication")).alias("spellings"))
    )


def physician_name_variants(items: DataFrame, rules: DataFrame) -> DataFrame:
    counts = items.groupBy("physician").agg(F.count(F.lit(1)).alias("items")).withColumn(
        "physician_key", normalize_key(F.col("physician"))
    )
    return counts.join(physician_rules(rules), "physician_key", "left").select(
        "physician_key",
        "physician",
        "items",
        "rule_site",
        F.when(F.col("rule_site").isNotNull(), F.col("type_contains").isNotNull()).alias("conditional"),
    )


# Reference SQL (DuckDB) over the report views.

LATE_FILE_LOSSES_SQL = CLEAN_REPORT_ROWS_SQL + """,
held AS (
  SELECT 'dispensing' AS domain, site, month, source_file, order_id AS record FROM d_all
  UNION SELECT 'stat', site, month, source_file, order_id FROM s_all
  UNION SELECT 'hold', h_all.site, h_all.month, h_all.source_file, order_id FROM h_all JOIN hold_rows USING (row_no)
  UNION SELECT 'rx', site, month, source_file, encounter_id FROM r_site
),
every AS (
  SELECT domain, site, month, count(*) AS reported
  FROM (SELECT DISTINCT domain, site, month, record FROM held) GROUP BY ALL
),
files AS (SELECT domain, site, month, source_file, count(*) AS n FROM held GROUP BY ALL),
winners AS (SELECT domain, site, month, arg_max(n, source_file) AS published FROM files GROUP BY ALL),
fullest AS (
  SELECT domain, site, month, source_file AS fullest_file FROM files
  QUALIFY row_number() OVER (PARTITION BY domain, site, month ORDER BY n DESC, source_file DESC) = 1
)
SELECT domain, site, month, reported, published, reported - published AS lost, fullest_file
FROM every JOIN winners USING (domain, site, month) JOIN fullest USING (domain, site, month)
"""
