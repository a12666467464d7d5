"""Monthly usage reports: pipe-boxed text with one block per species.

A block starts after two consecutive rule lines and its first boxed line
names the species. Sections Abilities, Items, Spreads and Moves run from
their header line to the next rule line; each entry is ``Name 12.345%``.
Reports are split into species blocks first, so every later window runs
over one block's few dozen lines rather than a whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skirmish.functions.keys import to_key

SECTIONS = {"Abilities": "abilities", "Items": "items", "Spreads": "spreads", "Moves": "moves"}
RULE = r"^\s*\+-+\+\s*$"
BLOCK_SPLIT = r"\n\s*\+-+\+\s*\n\s*\+-+\+\s*(?=\n|$)"
PCT = r"(\d+(?:\.\d+)?)%"


def report_entries(reports: DataFrame) -> DataFrame:
    """Entries of every report (see ``report_rows``) without their block position."""
    return report_rows(reports).drop("block_no")


def report_species(reports: DataFrame) -> DataFrame:
    """Species of each report with ``species_ord``, the position of their first block."""
    rows = report_rows(reports)
    return (rows.groupBy("report_id", "species").agg(F.min("block_no").alias("b"))
            .select("report_id", "species", F.row_number().over(
                Window.partitionBy("report_id").orderBy("b")).cast("int").alias("species_ord")))


def report_rows(reports: DataFrame) -> DataFrame:
    """Entries of every report: ``report_id, tier, month, species, kind, value, pct, ord, block_no``.

    Keys are normalized (lowercase, no ``space - . ' % * :``, no non-ASCII);
    spreads become ``nature:a,b,c,d,e,f``; hidden power moves gain ``60``;
    ``other`` entries are dropped. ``ord`` counts kept entries per report,
    species and kind, continuing when a species block repeats.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace("text", "\r", ""), F.lit("\n"))
    blocks = reports.select("report_id", "tier", "month",
                            F.posexplode(F.split(text, BLOCK_SPLIT)).alias("block_no", "block")).where("block_no > 0")
    lines = blocks.select("report_id", "tier", "month", "block_no",
                          F.posexplode(F.split("block", "\n")).alias("line_no", "line"))
    boxed = F.regexp_extract("line", r"^\s*\|(.*)\|\s*$", 1)
    lines = lines.select("*", F.col("line").rlike(RULE).alias("is_rule"),
                         F.when(F.col("line").rlike(r"^\s*\|.*\|\s*$"), F.trim(boxed)).alias("content"))
    kind = F.lit(None).cast("string")
    for header, name in SECTIONS.items():
        kind = F.when(F.col("content") == header, F.lit(name)).otherwise(kind)
    marker = F.when(F.col("is_rule"), F.lit("")).otherwise(kind)
    w = Window.partitionBy("report_id", "block_no").orderBy("line_no")
    lines = lines.select("*", F.last(marker, ignorenulls=True).over(w).alias("section"),
                         F.min_by("content", F.when(F.col("content").isNotNull(), F.col("line_no"))).over(
                             w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("title"))
    entries = lines.where(F.col("section").isin(*SECTIONS.values()) & F.col("content").rlike(PCT)
                          & ~F.col("content").isin(*SECTIONS.keys()))
    raw = F.trim(F.regexp_replace(F.regexp_extract("content", r"^(.*?)" + PCT, 1), r"\s+$", ""))
    spread = F.split(F.regexp_extract("content", r"^(\S+)", 1), ":")
    value = (F.when(F.col("section") == "spreads",
                    F.concat(to_key(F.get(spread, 0)), F.lit(":"), F.regexp_replace(F.get(spread, 1), "/", ",")))
             .otherwise(to_key(raw)))
    value = F.when((F.col("section") == "moves") & value.contains("hiddenpower"),
                   F.concat(value, F.lit("60"))).otherwise(value)
    is_spread_ok = (F.col("section") != "spreads") | F.regexp_extract("content", r"^(\S+)", 1).contains(":")
    out = entries.where(is_spread_ok).select(
        "report_id", "tier", "month", to_key("title").alias("species"), F.col("section").alias("kind"),
        value.alias("value"), F.regexp_extract("content", PCT, 1).cast("double").alias("pct"), "block_no", "line_no")
    out = out.where(F.col("value") != "other")
    rank = Window.partitionBy("report_id", "species", "kind").orderBy("block_no", "line_no")
    return out.select("report_id", "tier", "month", "species", "kind", "value", "pct",
                      F.row_number().over(rank).cast("int").alias("ord"), "block_no")
