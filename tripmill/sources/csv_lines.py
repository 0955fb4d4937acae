"""Read CSV files as numbered lines and parse each file using its own header.

Spark's CSV source applies one header to every file in a scan and does not preserve line order.
Zone lists need per-file headers and line order: each revision has its own header, and the last
line for a zone takes precedence. Multiline fields are not supported.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

# A quoted or unquoted field and its trailing comma. In a quoted field, "" is an escaped quote.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into `file_name`, `line_no` and `line_text` columns.

    Line numbers follow file order but have gaps between the input splits of a large file, so that
    each split can be numbered independently.
    """
    lines_df = spark.read.text(list(paths)).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    split_window = Window.partitionBy("file_name", "split_start").orderBy("position")
    line_no = col("split_start") + row_number().over(split_window)
    return lines_df.select("file_name", line_no.alias("line_no"), "line_text")


def _split_fields_sql(line_col: str) -> str:
    unquote_sql = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return (
        f"transform(regexp_extract_all({line_col} || ',', r'{_CSV_FIELD_PATTERN}', 1),"
        f""" field -> if(field LIKE '"%"', {unquote_sql}, field))"""
    )


def parse_csv_lines(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse data lines into `file_name`, `line_no` and the lowercase `columns` as strings.

    The first line of each file is its header, matched ignoring case and order. Missing columns,
    missing fields and empty fields are null; extra fields and empty lines are dropped.
    """
    headers_df = lines_df.groupBy("file_name").agg(
        expr("min(line_no) AS header_no"),
        expr("lower(min_by(line_text, line_no)) AS header"),
    )
    tokenized_df = (
        lines_df.join(headers_df, "file_name")
        .filter("line_no > header_no AND line_text != ''")
        .selectExpr(
            "file_name",
            "line_no",
            f"{_split_fields_sql('header')} AS names",
            f"{_split_fields_sql('line_text')} AS fields",
        )
    )
    column_exprs = (
        f"nullif(get(fields, int(array_position(names, '{column}')) - 1), '') AS {column}"
        for column in columns
    )
    return tokenized_df.selectExpr("file_name", "line_no", *column_exprs)
