"""CSV account exports stored one text line per row.

Input rows are (file_name, line_no, line). Lines are parsed with Spark's
``from_csv`` (JVM-side, no Python): fields split at commas outside double
quotes, quotes are removed and doubled quotes become one, an empty unquoted
field is NULL and a quoted empty field is the empty string; nothing is
trimmed. Every file is independent, so the work partitions by line; each line
meets its file's header (one small row per file) where it is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.schema import ACCOUNT_COLUMNS

HEADER = ",".join(ACCOUNT_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"
# Stand-in for a quoted empty field while parsing; no export text contains it.
_EMPTY_SENTINEL = "\u0001\u0002empty"
_CORRUPT = "__corrupt"
# Headers up to this many (some 300 bytes each) are sent to every task.
BROADCAST_FILES = 100_000

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DECIMAL_EXP_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
CUSTOMER_ID_PATTERN = r"^[0-9]{1,18}\z"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return from every line and a leading byte
    order mark from line 1."""
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1,
                  F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    return lines.select("file_name", F.col("line_no").cast("int").alias("line_no"),
                        text.alias("line"))


def with_file_header(lines: DataFrame) -> DataFrame:
    """Attach each file's (cleaned) line 1 as ``header``.

    The headers go to all tasks, so that lines stay where they are, unless there
    are more than ``BROADCAST_FILES`` files.
    """
    headers = (lines.filter(F.col("line_no") == 1)
               .select("file_name", F.col("line").alias("header"))
               .dropDuplicates(["file_name"]))
    if headers.limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        headers = F.broadcast(headers)
    return lines.join(headers, "file_name", "left")


def parse_fields(line: Column, names, with_corrupt=False) -> Column:
    """A struct of the line's CSV fields under ``names`` (all text).

    Missing trailing fields are NULL and extra fields are ignored; with
    ``with_corrupt`` the struct also carries the raw line in ``__corrupt``
    when the field count differs from ``len(names)``.
    """
    fields = [T.StructField(n, T.StringType()) for n in names]
    opts = {"escape": '"', "emptyValue": _EMPTY_SENTINEL, "mode": "PERMISSIVE"}
    if with_corrupt:
        fields.append(T.StructField(_CORRUPT, T.StringType()))
        opts["columnNameOfCorruptRecord"] = _CORRUPT
    return F.from_csv(line, T.StructType(fields).simpleString(), opts)


def _unsentinel(c: Column) -> Column:
    return F.when(c == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(c)


def data_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines after line 1 that are neither empty nor the file's header."""
    cleaned = with_file_header(clean_lines(lines))
    return cleaned.filter(
        (F.col("line_no") > 1) & (F.col("line") != F.lit(""))
        & (F.col("header").isNull() | (F.col("line") != F.col("header"))))


def scan_text(lines: DataFrame, names=ACCOUNT_COLUMNS) -> DataFrame:
    """file_name, line_no and every field as nullable text."""
    parsed = data_lines(lines).select(
        "file_name", "line_no", parse_fields(F.col("line"), names).alias("r"))
    return parsed.select("file_name", "line_no",
                         *[_unsentinel(F.col("r")[n]).alias(n) for n in names])


def _integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def _double_text(c: Column) -> Column:
    return c.rlike(DECIMAL_EXP_PATTERN)


def scan_inferred(lines: DataFrame, names=ACCOUNT_COLUMNS) -> DataFrame:
    """Text scan with one inferred type per column: bigint when every present
    value is an integer that fits 64 bits, else double when every present
    value is a decimal number (exponent allowed), else string. Surrounding
    spaces make a value text. Types come from one aggregate pass."""
    text = scan_text(lines, names)
    aggs = []
    for n in names:
        c = F.col(n)
        aggs += [F.count(c).alias(f"{n}__p"),
                 F.count_if(F.coalesce(_integer_text(c), F.lit(False))).alias(f"{n}__i"),
                 F.count_if(F.coalesce(_double_text(c), F.lit(False))).alias(f"{n}__d")]
    stats = text.agg(*aggs).first()
    exprs = {}
    for n in names:
        present, ints, dbls = stats[f"{n}__p"], stats[f"{n}__i"], stats[f"{n}__d"]
        if present > 0 and ints == present:
            exprs[n] = F.col(n).try_cast("bigint")
        elif present > 0 and dbls == present:
            exprs[n] = F.col(n).try_cast("double")
    return text.withColumns(exprs)


# Declared schema of a typed account export.
TYPED_SCHEMA = {
    "CustomerId": "bigint", "Surname": "string", "CreditScore": "int",
    "Geography": "string", "Gender": "string", "Age": "int", "Tenure": "int",
    "Balance": "double", "NumOfProducts": "int", "HasCrCard": "int",
    "IsActiveMember": "int", "EstimatedSalary": "double", "Exited": "string",
    "RecentSatisfactionScore": "int",
}


def convert_declared(c: Column, dtype: str) -> Column:
    """Text converted to a declared type; unparsable text gives NULL.

    Integers (int, bigint) must be optional sign and digits within range after
    trimming spaces; doubles a decimal number without exponent.
    """
    if dtype == "string":
        return c
    t = F.trim(c)
    if dtype in ("int", "bigint"):
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def scan_typed(lines: DataFrame, schema=None) -> DataFrame:
    """Text scan converted to a declared schema, field by field."""
    schema = schema or TYPED_SCHEMA
    names = list(schema)
    text = scan_text(lines, names)
    return text.select("file_name", "line_no",
                       *[convert_declared(F.col(n), schema[n]).alias(n) for n in names])


def ingest(lines: DataFrame, names=ACCOUNT_COLUMNS):
    """Validate and split export lines into (landing, quarantine).

    A file whose line 1 is not exactly the expected header is rejected whole:
    its lines go to quarantine with reason ``bad_header``. In accepted files a
    data line with other than len(names) fields, or whose first field is not
    an integer of 1 to 18 digits, goes to quarantine with its text. Landing
    rows carry file_name, line_no, the key as bigint and the other fields as
    text.
    """
    expected = ",".join(names)
    cleaned = with_file_header(clean_lines(lines))
    accepted = F.coalesce(F.col("header") == F.lit(expected), F.lit(False))
    rejected_files = cleaned.filter(~accepted).select(
        "file_name", "line_no", "line", F.lit("bad_header").alias("reason"))
    data = cleaned.filter(accepted & (F.col("line_no") > 1)
                          & (F.col("line") != F.lit("")) & (F.col("line") != F.col("header")))
    parsed = data.select("file_name", "line_no", "line",
                         parse_fields(F.col("line"), names, with_corrupt=True).alias("r"))
    key = F.col("r")[names[0]]
    reason = (F.when(F.col("r")[_CORRUPT].isNotNull(), F.lit("field_count"))
              .when(~F.coalesce(key.rlike(CUSTOMER_ID_PATTERN), F.lit(False)),
                    F.lit("bad_key")))
    parsed = parsed.withColumn("reason", reason)
    bad_lines = parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    landing = parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", key.cast("bigint").alias(names[0]),
        *[_unsentinel(F.col("r")[n]).alias(n) for n in names[1:]])
    return landing, rejected_files.unionByName(bad_lines)
