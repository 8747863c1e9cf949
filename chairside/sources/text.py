"""Tables as text: CSV records with a header, for exchange with the booking application.

NULL is an empty field and '' a quoted one; quotes are doubled, and values may span lines.
Flags are 1 or 0, instants are in UTC, lists are JSON. A value that its column's type can't
hold is reported, not lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, IntegralType, StringType,
                               StructType, TimestampType)

_QUOTES = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
_NOTHING = "\x00NULL"
"""What an empty field is read as; no stored text holds it."""
_DAY_MICROS = 86_400_000_000


def as_text(rows: DataFrame) -> DataFrame:
    """``rows`` with every column as the text it has in an export."""
    def text(name: str, kind: DataType) -> Column:
        value = F.col(name)
        if isinstance(kind, BooleanType):
            return value.cast("int").cast("string")
        if isinstance(kind, TimestampType):
            micros = F.unix_micros(value)
            rest = F.pmod(micros, F.lit(_DAY_MICROS))
            clock = F.format_string("%02d:%02d:%02d.%06d", F.floor(rest / 3_600_000_000), F.floor(rest / 60_000_000) % 60,
                                    F.floor(rest / 1_000_000) % 60, rest % 1_000_000)
            day = F.date_from_unix_date(F.floor(micros / _DAY_MICROS).cast("int"))
            return F.when(value.isNotNull(), F.concat_ws(" ", day.cast("string"), clock))
        return F.to_json(value) if isinstance(kind, ArrayType) else value.cast("string")

    return rows.select(*(text(field.name, field.dataType).alias(field.name) for field in rows.schema))


def write_text(rows: DataFrame, path: str) -> None:
    """Write columns of text as a new folder of CSV files."""
    rows.write.mode("errorifexists").options(**_QUOTES, nullValue="", emptyValue='""').csv(path)


def read_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The records of an export as text. A file is read by one task, as values may span
    lines, so large exports should come in several files."""
    schema = ", ".join(f"`{name}` string" for name in names)
    return (spark.read.schema(schema).options(**_QUOTES, multiLine="true", lineSep="\n", nullValue=_NOTHING, emptyValue="")
            .csv(path))


def _parsed(text: Column, kind: DataType) -> Column:
    """The value that ``text`` stands for, NULL if there is none."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, BooleanType):
        return F.when(text.isin("1", "true"), True).when(text.isin("0", "false"), False)
    if isinstance(kind, TimestampType):
        zone = F.when(text.rlike(r"(Z|[+-]\d\d:\d\d)\z"), "").otherwise("Z")
        pattern, text = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)\z", F.concat(text, zone)
    elif isinstance(kind, DateType):
        pattern = r"^\d{4}-\d\d-\d\d\z"
    elif isinstance(kind, DecimalType):
        pattern = rf"^[+-]?\d{{1,{kind.precision - kind.scale}}}(\.\d{{1,{kind.scale}}})?\z"
    elif isinstance(kind, IntegralType):
        pattern = r"^[+-]?\d+\z"
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, IntegralType):
        number = r"\s*-?(0|[1-9]\d*)\s*"
        values = F.from_json(F.when(text.rlike(rf"^\s*\[({number}(,{number})*|\s*)\]\s*\z"), text), kind)
        return F.when(~F.exists(values, lambda value: value.isNull()), values)
    else:
        raise TypeError(f"no text form for {kind.simpleString()}")
    return F.when(text.rlike(pattern), text).try_cast(kind)


def _unreadable(schema: StructType) -> Column:
    bad = [F.when(F.col(name).isNotNull() & _parsed(F.col(name), schema[name].dataType).isNull(), F.lit(name))
           for name in sorted(schema.names)]
    return F.filter(F.array(*bad), lambda name: name.isNotNull()).alias("bad_columns")


def typed_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Records of text as typed rows with ``bad_columns``: the names of the columns, in
    alphabetical order, whose text is no value of their type. Those are NULL in the row."""
    return records.select(*(_parsed(F.col(field.name), field.dataType).alias(field.name) for field in schema),
                          _unreadable(schema))


def load_outputs(spark: SparkSession, path: str, schema: StructType) -> dict[str, DataFrame]:
    """The typed rows of an export, and its records with unreadable values, text as exported."""
    records = read_text(spark, path, schema.names)
    return {"rows": typed_rows(records, schema),
            "quarantine": records.select("*", _unreadable(schema)).filter(F.size("bad_columns") > 0)}
