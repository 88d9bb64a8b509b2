"""Jobs over raw export files and approximate route statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import approx
from tripwise.plans import tables
from tripwise.sources.exports import ingest_export_lines, quarantine_export_lines
from tripwise.sources.purchases import read_table, table_path


def export_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase rows parsed from raw export files, by header name."""
    return ingest_export_lines(read_table(spark, tables_dir, "export_lines"))


def export_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export data lines that cannot be parsed, with the reason."""
    return quarantine_export_lines(read_table(spark, tables_dir, "export_lines"))


def approx_route_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per route."""
    return approx.route_reach(tables.purchases_clean(spark, tables_dir))


def top_routes_approx(spark: SparkSession, tables_dir: str, k: int = tables.TOP_ROUTES) -> DataFrame:
    """About the ``k`` most purchased routes, ranked from a sample and counted exactly."""
    return approx.approx_top_routes(tables.purchases_clean(spark, tables_dir), k)


def approx_days_to_next_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to the next top-route purchase."""
    return approx.days_to_next_quantiles(tables.purchase_successors(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the export parser, over ``export_lines``.
_EXPORT_LINES_CTE = r"""
lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM export_lines
),
headers AS (
  SELECT file_name, regexp_replace(text, '^' || chr(65279), '') AS header FROM lines WHERE line_no = 1
),
framed AS (
  SELECT l.*, h.header,
    CASE WHEN contains(h.header, ';') THEN ';' ELSE ',' END AS sep
  FROM lines l LEFT JOIN headers h USING (file_name)
),
tokenised AS (
  SELECT *,
    CASE WHEN sep = ';' THEN string_split(header, ';')
         ELSE string_split(header, ',') END AS names,
    CASE WHEN sep = ';' THEN string_split(text, ';')
         ELSE regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) END AS tokens,
    length(text) - length(replace(text, '"', '')) AS quotes
  FROM framed
),
classified AS (
  SELECT *,
    CASE WHEN sep = ';' THEN tokens
         ELSE list_transform(tokens, lambda x: CASE WHEN starts_with(x, '"')
                                               THEN replace(substring(x, 2, length(x) - 2), '""', '"')
                                               ELSE x END) END AS fields,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN regexp_full_match(text, '\s*') OR text = header THEN 'skipped'
         WHEN sep = ',' AND array_to_string(tokens, ',') <> text AND quotes % 2 = 1 THEN 'unclosed_quote'
         WHEN sep = ',' AND array_to_string(tokens, ',') <> text THEN 'field_count'
         WHEN len(tokens) <> len(names) THEN 'field_count'
         ELSE 'ingested' END AS kind
  FROM tokenised
)
"""


def _export_field(name: str) -> str:
    value = f"CASE WHEN list_position(names, '{name}') > 0 THEN fields[list_position(names, '{name}')] END"
    return f"CASE WHEN ({value}) IN ('', 'NA', 'NULL', 'null', 'N/A') THEN NULL ELSE ({value}) END AS {name}"


EXPORT_LINE_QUARANTINE_SQL = f"""WITH {_EXPORT_LINES_CTE}
SELECT file_name, line_no, line, kind AS reason FROM classified WHERE kind IN ('unclosed_quote', 'field_count')"""

EXPORT_FILES_INGEST_SQL = f"""WITH {_EXPORT_LINES_CTE},
raw AS (
  SELECT file_name, line_no,
    {_export_field("localizer_id")}, {_export_field("fk_contact")}, {_export_field("date_purchase")},
    {_export_field("time_purchase")}, {_export_field("place_origin_departure")},
    {_export_field("place_destination_departure")}, {_export_field("gmv_success")},
    {_export_field("total_tickets_quantity_success")}
  FROM classified WHERE kind = 'ingested'
),
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchase, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(date_purchase, '%d/%m/%Y') AS DATE) END AS purchase_date,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN CAST(split_part(time_purchase, ':', 1) AS INTEGER) END AS hh,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN CAST(split_part(time_purchase, ':', 2) AS INTEGER) END AS mi,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
         THEN CAST(split_part(time_purchase, ':', 3) AS INTEGER) END AS ss
  FROM raw
)
SELECT file_name, line_no, localizer_id, fk_contact, purchase_date,
  CASE WHEN purchase_date IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
       THEN make_timestamp(year(purchase_date), month(purchase_date), day(purchase_date), hh, mi, CAST(ss AS DOUBLE))
       END AS purchase_datetime,
  place_origin_departure || ' - ' || place_destination_departure AS route,
  CASE WHEN regexp_full_match(gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?')
       THEN TRY_CAST(gmv_success AS DECIMAL(18,2)) END AS gmv_success,
  CASE WHEN regexp_full_match(total_tickets_quantity_success, '[0-9]+')
       THEN TRY_CAST(total_tickets_quantity_success AS INTEGER) END AS tickets
FROM dated"""
