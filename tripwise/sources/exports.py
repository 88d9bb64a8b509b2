"""Parsing raw delimited purchase export files held as one row per physical line.

Every step is a column expression or a join, so parsing runs on the
executors inside code-generated stages:

* line 1 of each file is its header (a leading byte-order mark removed); the
  separator is ``;`` when the header contains one, else ``,``;
* data lines meet their file's header through an equi-join on the file name
  (a per-file window would put a whole file in one task);
* ``;`` lines are split plainly; ``,`` lines are tokenised by a regular
  expression that understands double-quoted fields with doubled inner quotes,
  and are accepted only when the tokens rebuild the line exactly;
* fields map to columns by header name, so column order may vary by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import NULL_TOKENS, null_if_token, parse_amount, parse_count, parse_day_first_date, route_key
from tripwise.functions.columns import parse_time_parts, timestamp_at

EXPORT_COLUMNS = (
    "file_name",
    "line_no",
    "localizer_id",
    "fk_contact",
    "purchase_date",
    "purchase_datetime",
    "route",
    "gmv_success",
    "tickets",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")

# One comma-separated field, preceded by its comma: a quoted field with
# doubled inner quotes, an unquoted field not starting with a quote, or empty.
# Runs are possessive, so that fields of any length match without backtracking.
_OPEN_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_COMMA_FIELD = rf',({_OPEN_QUOTED}"|[^,"][^,]*+|)'
# Whole fields, and then one whose quote is never closed.
_UNCLOSED = rf'^(?:{_COMMA_FIELD}(?=,|\z))*+,{_OPEN_QUOTED}\z'

_SOURCE_FIELDS = (
    "localizer_id",
    "fk_contact",
    "date_purchase",
    "time_purchase",
    "place_origin_departure",
    "place_destination_departure",
    "gmv_success",
    "total_tickets_quantity_success",
)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its header, parsed fields and a ``kind``.

    ``kind`` is 'header', 'skipped' (blank or a repeated header), 'ingested',
    'unclosed_quote' or 'field_count'; ``fields`` holds the unquoted field
    texts of parseable data lines.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("file_name", "line_no", "line", text.alias("text"))
    headers = base.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(F.col("text"), "^\ufeff", "").alias("header")
    )
    headers = headers.select(
        "file_name",
        "header",
        F.when(F.col("header").contains(";"), F.lit(";")).otherwise(F.lit(",")).alias("sep"),
    ).withColumn(
        "names",
        F.when(F.col("sep") == ";", F.split("header", ";", -1)).otherwise(
            F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("header")), F.lit(_COMMA_FIELD), 1), _unquote)
        ),
    )
    joined = base.join(headers, "file_name", "left")
    comma = F.col("sep") == ","
    raw_tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_COMMA_FIELD), 1)
    unclosed = F.concat(F.lit(","), F.col("text")).rlike(_UNCLOSED)
    parsed = joined.withColumns(
        {
            "_tokens": F.when(comma, raw_tokens).otherwise(F.split(F.col("text"), ";", -1)),
        }
    ).withColumns(
        {
            "_rebuilt": F.when(comma, F.array_join(F.col("_tokens"), ",")).otherwise(F.col("text")),
            "fields": F.when(comma, F.transform(F.col("_tokens"), _unquote)).otherwise(F.col("_tokens")),
        }
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("text").rlike(r"(?U)^\s*$") | (F.col("text") == F.col("header")), F.lit("skipped"))
        .when(comma & (F.col("_rebuilt") != F.col("text")) & unclosed, F.lit("unclosed_quote"))
        .when(F.col("_rebuilt") != F.col("text"), F.lit("field_count"))
        .when(F.size("fields") != F.size("names"), F.lit("field_count"))
        .otherwise(F.lit("ingested"))
    )
    return parsed.withColumn("kind", kind).drop("_tokens", "_rebuilt")


def export_field(name: str) -> Column:
    """The text under header ``name`` of a classified line; null if it is missing or stands for a missing value."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return null_if_token(F.get(F.col("fields"), (pos - 1).cast("int")), NULL_TOKENS)


def ingest_export_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed purchase rows from the parseable data lines of export files, with further fields ``keep`` as text."""
    ok = classify_lines(lines).where(F.col("kind") == "ingested")
    raw = ok.select("file_name", "line_no", *[export_field(c).alias(c) for c in (*_SOURCE_FIELDS, *keep)])
    parsed = raw.select(
        "file_name",
        "line_no",
        "localizer_id",
        "fk_contact",
        parse_day_first_date(F.col("date_purchase")).alias("purchase_date"),
        parse_time_parts(F.col("time_purchase")).alias("_time"),
        route_key("place_origin_departure", "place_destination_departure").alias("route"),
        parse_amount("gmv_success").alias("gmv_success"),
        parse_count("total_tickets_quantity_success").alias("tickets"),
        *keep,
    )
    typed = parsed.withColumn("purchase_datetime", timestamp_at(F.col("purchase_date"), F.col("_time")))
    return typed.select(*EXPORT_COLUMNS, *keep)


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, unchanged, with 'unclosed_quote' or 'field_count'."""
    bad = classify_lines(lines).where(F.col("kind").isin("unclosed_quote", "field_count"))
    return bad.withColumnRenamed("kind", "reason").select(*QUARANTINE_COLUMNS)
