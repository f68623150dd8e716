"""Monthly clickstream lines: ``prev TAB curr TAB type TAB n``.

Lines are checked with built-in expressions: exactly four tab-separated fields and
a count of ASCII digits below 2^63. No quoting applies, so titles starting with a
double quote are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import fail_unless
from linkgraph.session import spread

CLICK_TYPES = ("external", "link")


def _field(number: int) -> Column:
    """A field of a line that has four; cut out directly, as splitting every line costs several times as much."""
    return F.substring_index(F.substring_index("line", "\t", number), "\t", -1)


def well_formed() -> Column:
    """True for a line with four fields whose count is a non-negative 64-bit integer."""
    count, without_tabs = F.substring_index("line", "\t", -1), F.replace(F.col("line"), F.lit("\t"), F.lit(""))
    return (
        (F.octet_length("line") - F.octet_length(without_tabs) == 3)
        & F.coalesce(count.rlike(r"^[0-9]+\z"), F.lit(False))
        & count.try_cast("long").isNotNull()
    )


def parsed_fields() -> list[Column]:
    """The four typed columns of a well-formed line; titles get spaces for underscores."""
    return [
        F.replace(_field(1), F.lit("_"), F.lit(" ")).alias("prev_title"),
        F.replace(_field(2), F.lit("_"), F.lit(" ")).alias("curr_title"),
        _field(3).alias("click_type"),
        _field(4).cast("long").alias("n"),
    ]


def clickstream_rows(lines: DataFrame) -> DataFrame:
    """Well-formed lines as ``prev_title, curr_title, click_type, n``; malformed lines skipped."""
    return spread(lines).filter(well_formed()).select(*parsed_fields())


def clickstream_strict(lines: DataFrame) -> DataFrame:
    """All lines as typed rows; the job fails on the first malformed line."""
    checked = lines.filter(
        fail_unless(
            well_formed(),
            F.concat(F.lit("malformed clickstream line "), F.col("line_no").cast("string"),
                     F.lit(" of "), F.col("source_file")),
        )
    )
    return checked.select(*parsed_fields())


def clickstream_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines with their file and line number, unchanged."""
    return lines.filter(~well_formed()).select("source_file", "line_no", "line")


def typed_clicks(lines: DataFrame) -> DataFrame:
    """Well-formed ``external`` and ``link`` rows; other types are dropped."""
    return clickstream_rows(lines).filter(F.col("click_type").isin(*CLICK_TYPES))


def external_visits(rows: DataFrame) -> DataFrame:
    """``prev_title, curr_title, clickstream`` of ``external`` rows."""
    return rows.filter(F.col("click_type") == "external").select(
        "prev_title", "curr_title", F.col("n").alias("clickstream")
    )


def link_clicks(rows: DataFrame) -> DataFrame:
    """``prev_title, curr_title, internal_clickstream`` of ``link`` rows."""
    return rows.filter(F.col("click_type") == "link").select(
        "prev_title", "curr_title", F.col("n").alias("internal_clickstream")
    )


def click_totals(external: DataFrame) -> DataFrame:
    """``id, clickstream``: external visits summed per page over all referrers."""
    return external.groupBy(F.col("curr_title").alias("id")).agg(F.sum("clickstream").alias("clickstream"))


def read_clickstream_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Clickstream TSV files as lines ``source_file, line_no, line``.

    ``line_no`` is not known to a parallel text reader and is null here.
    """
    return spark.read.text(paths).select(
        F.input_file_name().alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


# Reference SQL for parsing lines: four tab-separated fields and a count below 2^63.
_WELL_FORMED = """L AS (SELECT source_file, line_no, line, string_split(line, chr(9)) AS f FROM clickstream_lines),
W AS (SELECT * FROM L WHERE len(f) = 4 AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)"""
CLICKSTREAM_REJECTS_SQL = f"""WITH {_WELL_FORMED}
SELECT source_file, line_no, line FROM L WHERE (source_file, line_no) NOT IN (SELECT source_file, line_no FROM W)"""
GET_CLICKSTREAM_SQL = f"""WITH {_WELL_FORMED}
SELECT replace(f[1], '_', ' ') AS prev_title, replace(f[2], '_', ' ') AS curr_title, f[3] AS click_type,
  CAST(f[4] AS BIGINT) AS n FROM W WHERE f[3] IN ('external', 'link')"""
CLICK_TOTALS_SQL = f"""WITH {_WELL_FORMED}
SELECT replace(f[2], '_', ' ') AS id, CAST(SUM(CAST(f[4] AS BIGINT)) AS BIGINT) AS clickstream
FROM W WHERE f[3] = 'external' GROUP BY 1"""
