"""Routing landed workbooks to a report domain and hospital by file name.

The name decides what a workbook holds. On the lower-cased name the first
domain token found wins: ``wasfaty`` (prescriptions, ``rx``), ``hold``, then
``stat``; otherwise a hospital token means a dispensing report. Substring tests
apply anywhere in the name, so ``threshold`` routes to hold and ``status`` to
STAT. Hold and prescription reports carry no hospital; a STAT report without a
hospital token, a file not ending in ``.xlsx`` (any case) and a name with no
token at all are not routed.

Routing is a per-row expression on ``source_file`` rather than a join, so it
costs no shuffle and runs inside codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings


def site_of_name(source_file: Column, settings: KpiSettings = DEFAULT) -> Column:
    name = F.lower(source_file)
    out = None
    for site, tokens in settings.site_tokens:
        cond = reduce(lambda a, b: a | b, [name.contains(t) for t in tokens])
        out = F.when(cond, F.lit(site)) if out is None else out.when(cond, F.lit(site))
    return out


def route(source_file: Column, settings: KpiSettings = DEFAULT) -> tuple[Column, Column]:
    """(kind, site) of a report file name; kind is dispensing, stat, hold, rx or null."""
    name = F.lower(source_file)
    site = site_of_name(source_file, settings)
    is_report = name.endswith(settings.report_extension.lower())
    kind = (
        F.when(~is_report, F.lit(None))
        .when(name.contains(settings.rx_token), F.lit("rx"))
        .when(name.contains(settings.hold_token), F.lit("hold"))
        .when(name.contains(settings.stat_token), F.when(site.isNotNull(), F.lit("stat")))
        .when(site.isNotNull(), F.lit("dispensing"))
    ).cast("string")
    site_out = F.when(~F.coalesce(kind.isin("hold", "rx"), F.lit(False)), site).cast("string")
    return kind, site_out


def with_route(df: DataFrame, settings: KpiSettings = DEFAULT, source: str = "source_file") -> DataFrame:
    """Add ``kind`` and ``site`` from the file name, staged so each test runs once per row."""
    name = F.lower(F.col(source))
    token_site = "__route_site"
    staged = df.withColumn(token_site, site_of_name(F.col(source), settings))
    kind = (
        F.when(~name.endswith(settings.report_extension.lower()), F.lit(None))
        .when(name.contains(settings.rx_token), F.lit("rx"))
        .when(name.contains(settings.hold_token), F.lit("hold"))
        .when(name.contains(settings.stat_token), F.when(F.col(token_site).isNotNull(), F.lit("stat")))
        .when(F.col(token_site).isNotNull(), F.lit("dispensing"))
    ).cast("string")
    staged = staged.withColumn("kind", kind)
    site = F.when(~F.coalesce(F.col("kind").isin("hold", "rx"), F.lit(False)), F.col(token_site)).cast("string")
    return staged.withColumn("site", site).drop(token_site)


def route_report_files(report_frames: list[DataFrame], settings: KpiSettings = DEFAULT) -> DataFrame:
    """One row per distinct source_file over the given report tables, with its (kind, site).

    Distinct file names are few compared with rows; the distinct is a partial
    aggregate on each scan before any shuffle.
    """
    files = reduce(
        lambda a, b: a.unionByName(b), [f.select("source_file").distinct() for f in report_frames]
    ).distinct()
    kind, site = route(F.col("source_file"), settings)
    return files.select("source_file", kind.alias("kind"), site.alias("site"))
