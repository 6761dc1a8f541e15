"""SMS probe lines read one by one as strict CSV records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMS_HEADER = "UserId,UUID,Version,Address,ContactId,Date,Body,Type"
SMS_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Stands for a comma between fields while quotes are resolved.  Where the text
# itself holds the first character, it is followed by the other letter.
_ESCAPE, _ESCAPED, _SEPARATOR = "\x01", "\x01e", "\x01s"


def csv_fields(line: str | Column) -> Column:
    """Fields of one CSV line; null where a quote stands out of place.

    A field is free of double quotes, or wrapped in them with inner ones
    doubled.  Cut at its quotes, a sound line alternates between text outside
    and inside them.  Outside text is either empty, which is a doubled quote,
    or begins and ends with a comma, given one more at both ends of the line.
    """
    line = F.col(line) if isinstance(line, str) else line
    framed = F.concat(F.lit(","), F.replace(line, F.lit(_ESCAPE), F.lit(_ESCAPED)), F.lit(","))
    pieces = F.transform(
        F.split(framed, '"', -1),
        lambda piece, i: F.when(i % 2 == 1, piece)
        .when(piece == "", F.lit('"'))
        .when(piece.startswith(",") & piece.endswith(","), F.replace(piece, F.lit(","), F.lit(_SEPARATOR))),
    )
    sound = (F.size(pieces) % 2 == 1) & ~F.exists(pieces, lambda piece: piece.isNull())
    fields = F.split(F.array_join(pieces, ""), _SEPARATOR, -1)
    fields = F.slice(fields, 2, F.size(fields) - 2)
    return F.when(sound, F.transform(fields, lambda f: F.replace(f, F.lit(_ESCAPED), F.lit(_ESCAPE))))


def _digits(text: Column, data_type: str) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def parse_sms_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) of ``lines`` (line_id, value, ...); header lines are in neither.

    Rejected lines keep all their columns.  Dates are UTC; an empty version,
    address or contact is null and an empty body stays empty.
    """
    user, uuid, version, address, contact, date, body, kind = [F.get("_fields", F.lit(i)) for i in range(8)]
    parsed = lines.where(~F.col("value").eqNullSafe(SMS_HEADER)).withColumn("_fields", csv_fields("value"))
    parsed = parsed.withColumn(
        "_record",
        F.when(
            (F.size("_fields") == 8) & (user != ""),
            F.struct(
                "line_id",
                user.alias("user_id"),
                _digits(uuid, "bigint").alias("uuid"),
                F.nullif(version, F.lit("")).alias("version"),
                F.nullif(address, F.lit("")).alias("address"),
                F.nullif(contact, F.lit("")).alias("contact_id"),
                F.when(date.rlike(SMS_DATE), F.concat(date, F.lit("Z")).try_cast("timestamp")).alias("date"),
                body.alias("body"),
                _digits(kind, "int").alias("type"),
            ),
        ),
    )
    sound = F.col("_record.uuid").isNotNull() & F.col("_record.date").isNotNull() & F.col("_record.type").isNotNull()
    return parsed.where(sound).select("_record.*"), parsed.where(~sound).select(*lines.columns)
