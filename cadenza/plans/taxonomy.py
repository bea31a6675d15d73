"""Genre-report text: parsing header and entry lines, rebuilding the ranked report, ranked subgenre lists.

A report file is a sequence of lines: '## NAME (Total: n)' opens a family section and
'- name: n' lines are its entries. Each entry takes the latest header above it in the
same file, found with a running last-non-null window per file in line order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.text import title_case
from cadenza.sources.tables import load, work_dir

HEADER_PATTERN = r"^##\s*(.+?)\s*\(Total:\s*\d+\)\s*$"
ENTRY_PATTERN = r"^-\s*(.+?):\s*(\d+)\s*$"


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, family, subgenre, count) for every entry line below a header, repeats kept."""
    header = F.when(F.col("line").rlike(HEADER_PATTERN),
                    F.lower(F.trim(F.regexp_extract("line", HEADER_PATTERN, 1))))
    is_entry = F.col("line").rlike(ENTRY_PATTERN)
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = (lines.where(F.col("line").rlike(HEADER_PATTERN) | is_entry)
              .select("file", "line_no", "line", F.last(header, ignorenulls=True).over(w).alias("family"),
                      is_entry.alias("is_entry")))
    return tagged.where(F.col("is_entry") & F.col("family").isNotNull()).select(
        "file", "line_no", "family",
        F.lower(F.trim(F.regexp_extract("line", ENTRY_PATTERN, 1))).alias("subgenre"),
        F.regexp_extract("line", ENTRY_PATTERN, 2).cast("bigint").alias("count"))


def parse_genre_report(spark: SparkSession, base: str) -> DataFrame:
    """Family and subgenre entries of the genre-report lines, in file order, repeats kept."""
    return parse_report_lines(load(spark, base, "taxonomy_lines"))


_PARSE_CTE_SQL = r"""
t AS (SELECT file, line_no, line,
  CASE WHEN regexp_matches(line, '^##\s*(.+?)\s*\(Total:\s*\d+\)\s*$')
       THEN lower(trim(regexp_extract(line, '^##\s*(.+?)\s*\(Total:\s*\d+\)\s*$', 1))) END AS header,
  regexp_matches(line, '^-\s*(.+?):\s*(\d+)\s*$') AS is_entry
  FROM taxonomy_lines
  WHERE regexp_matches(line, '^##\s*(.+?)\s*\(Total:\s*\d+\)\s*$') OR regexp_matches(line, '^-\s*(.+?):\s*(\d+)\s*$')),
f AS (SELECT *, last_value(header IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS family FROM t),
e AS (SELECT file, line_no, family, lower(trim(regexp_extract(line, '^-\s*(.+?):\s*(\d+)\s*$', 1))) AS subgenre,
  regexp_extract(line, '^-\s*(.+?):\s*(\d+)\s*$', 2)::BIGINT AS count FROM f WHERE is_entry AND family IS NOT NULL)
"""
PARSE_GENRE_REPORT_SQL = f"WITH {_PARSE_CTE_SQL} SELECT * FROM e"


def report_table(entries: DataFrame) -> DataFrame:
    """Per (family, subgenre): summed count, family total, rank in the family and the report line."""
    sums = entries.groupBy("family", "subgenre").agg(F.sum("count").alias("count"))
    totals = sums.groupBy("family").agg(F.sum("count").alias("family_total"))
    w = Window.partitionBy("family").orderBy(F.col("count").desc(), F.col("subgenre").asc())
    return (sums.join(totals, "family")
            .select("family", "subgenre", "count", "family_total", F.row_number().over(w).cast("int").alias("rank"),
                    F.format_string("- %s: %d", F.col("subgenre"), F.col("count")).alias("line")))


def report_text(table: DataFrame) -> DataFrame:
    """Report lines in order: per family (largest total first) an upper-cased header with its total, then entries by rank."""
    fam = table.select("family", "family_total").distinct()
    headers = fam.select("family", "family_total", F.lit(0).alias("rank"),
                         F.format_string("## %s (Total: %d)", F.upper("family"), F.col("family_total")).alias("line"))
    body = table.select("family", "family_total", "rank", "line")
    return (headers.unionByName(body)
            .orderBy(F.col("family_total").desc(), F.col("family"), F.col("rank")).select("line"))


def genre_report(spark: SparkSession, base: str, text_path: str | None = None) -> DataFrame:
    """Ranked (family, subgenre) rows with family totals; also writes the rebuilt report text."""
    table = report_table(parse_report_lines(load(spark, base, "taxonomy_lines")))
    report_text(table).write.text(text_path or f"{work_dir(spark, 'genre_report')}/{uuid.uuid4().hex}")
    return table


GENRE_REPORT_SQL = f"""WITH {_PARSE_CTE_SQL},
s AS (SELECT family, subgenre, sum(count)::BIGINT AS count FROM e GROUP BY family, subgenre)
SELECT family, subgenre, count, (sum(count) OVER (PARTITION BY family))::BIGINT AS family_total,
  row_number() OVER (PARTITION BY family ORDER BY count DESC, subgenre)::INTEGER AS rank,
  '- ' || subgenre || ': ' || count AS line FROM s"""


def ranked_subgenres(entries: DataFrame) -> DataFrame:
    """Per family, distinct subgenres by summed count (ties by first appearance), family name first when absent."""
    per = entries.groupBy("family", "subgenre").agg(
        F.sum("count").alias("total"), F.min(F.struct("file", "line_no")).alias("first"))
    w = Window.partitionBy("family").orderBy(F.col("total").desc(), F.col("first").asc())
    ranked = per.select("family", "subgenre", F.row_number().over(w).alias("pos"))
    present = ranked.where(F.col("subgenre") == F.col("family")).select("family", F.lit(True).alias("has_self"))
    families = entries.select("family").distinct().join(present, "family", "left")
    shifted = ranked.join(families, "family").select(
        "family", "subgenre",
        F.when(F.col("has_self").isNull(), F.col("pos") + 1).otherwise(F.col("pos")).alias("position"))
    heads = families.where(F.col("has_self").isNull()).select("family", F.col("family").alias("subgenre"),
                                                              F.lit(1).alias("position"))
    return shifted.unionByName(heads).select("family", F.col("position").cast("int").alias("position"),
                                             title_case(F.col("subgenre")).alias("subgenre"))


def ranked_subgenres_job(spark: SparkSession, base: str) -> DataFrame:
    """Title-cased subgenres ranked per family, the family's own name first when it is not listed."""
    return ranked_subgenres(parse_report_lines(load(spark, base, "taxonomy_lines")))
