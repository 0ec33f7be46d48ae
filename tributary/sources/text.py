"""Text-line sources and sinks, and parsers for the line formats.

``follow_lines`` holds one ``src dst`` edge per line; ``profile_lines`` holds
ragged ``id,handle[,name]`` user rows. Both parsers return the valid rows and
the rejected lines, so bad input stays visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import ASCII_WS, split_on_comma


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as text lines, one file per
    partition."""
    df.write.mode(mode).text(path)


# A valid edge line: an integer, a run of ASCII white space, an integer, then
# the end of the line or white space followed by anything. This is exactly
# "the first two fields of a white-space split are integers".
EDGE_LINE = f"(?s)^([+-]?[0-9]+){ASCII_WS}+([+-]?[0-9]+)(?:{ASCII_WS}.*)?\\z"

# A valid profile line starts with an integer followed by a comma or the end.
PROFILE_ID = "^([+-]?[0-9]+)(?:,|\\z)"


def parse_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_id, line)`` rows of ``src dst`` pairs.

    Empty lines and lines starting with ``#`` are skipped. Other lines split
    at runs of ASCII white space (trailing ones dropped); a line is a valid
    edge when its first two fields are decimal 64-bit integers. Extra fields
    are ignored; repeats and self-loops are kept. Validation is one anchored
    regular expression per line, so no field array is built.

    Returns ``(edges(line_id, src, dst), rejected(line_id, line))``.
    """
    skipped = (F.col("line") == "") | F.col("line").startswith("#")
    src = F.regexp_extract(F.col("line"), EDGE_LINE, 1).try_cast("bigint")
    dst = F.regexp_extract(F.col("line"), EDGE_LINE, 2).try_cast("bigint")
    parsed = lines.where(~skipped).select("line_id", "line", src.alias("src"), dst.alias("dst"))
    valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    edges = parsed.where(valid).select("line_id", "src", "dst")
    rejected = parsed.where(~valid).select("line_id", "line")
    return edges, rejected


def parse_profile_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(line_id, line)`` rows of ``id,attr,attr,...``.

    Lines split at every comma with trailing empty fields dropped; no quoting
    or trimming. A line is valid when its first field is a decimal 64-bit
    integer; the remaining fields, exactly as written, are its attributes.

    Returns ``(users(line_id, id, attrs), rejected(line_id, line))``.
    """
    uid = F.regexp_extract(F.col("line"), PROFILE_ID, 1).try_cast("bigint")
    tagged = lines.select("line_id", "line", uid.alias("id"))
    valid = F.col("id").isNotNull()
    fields = split_on_comma(F.col("line"))
    users = (tagged.where(valid)
                   .select("line_id", "id",
                           F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("attrs")))
    rejected = tagged.where(~valid).select("line_id", "line")
    return users, rejected
