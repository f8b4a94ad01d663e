"""Landed files, read from their physical lines as CSV records.

``landing_lines`` holds one row per physical line of every landed object.  Most
records are one line, but RFC 4180 lets a quoted field hold a line break, so a record
can span lines, and whether a line continues a record depends on the parser state
left by the lines before it.

1. One scan finds the lines that, read from a record start, end inside a quoted field.
   If there are none, every non-blank line is a record.
2. For each of them, the lines just after it are searched for the one that closes the quote,
   in growing steps.  Windows over these few lines alone tell which of them begin a record.
3. The lines of multi-line records are joined to their text and assembled per record; every
   other line is a record by itself.  Spark chooses the joins by the size of the written
   table of such lines.

Windows run per object version, never per key, so the re-uploads of a hot key
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lander.functions.csvtext import all_fields, field_count, split_fields, strip_bom, strip_cr
from lander.functions.fields import is_bad_field, parse_as
from lander.schemas import ARTIST_HEADER, LANDING_COLUMNS, LANDING_SCHEMA, PAYLOAD_COLUMNS
from lander.session import materialize

# Lines to look ahead for the end of an open quote, at first and how much further each time.
FIRST_STEP = 8
GROWTH = 16
STEP_CONF = "lander.records.firstStep"

ID_COLUMNS = ["object_id", "bucket", "object_key"]


# One CSV field read from its start, as RFC 4180 parsers do it: a field opening with a
# quote runs to the closing quote (a doubled quote is a literal quote) and then, like
# an unquoted field, up to the next comma; a quote inside an unquoted field is literal.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_OPEN_TAIL = r'"(?:[^"]++|"")*+\z'
# A line that, read from a record start, ends inside a quoted field.
OPENS_FROM_START = r"^(?:" + _FIELD + r",)*+" + _OPEN_TAIL
# A line that, read from inside a quoted field, still ends inside one.
OPENS_FROM_INSIDE = r'^(?:[^"]++|"")*+(?:\z|"[^,]*+,(?:' + _FIELD + r",)*+" + _OPEN_TAIL + ")"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, with ``text`` (no trailing CR) and ``raw`` kept."""
    return lines.where(F.col("line_no") >= 1).select(
        *ID_COLUMNS,
        "line_no",
        F.col("line").alias("raw"),
        strip_cr(F.col("line")).alias("text"),
    )


def lines_of(lines: DataFrame, ids: DataFrame, purpose: str = "wanted-objects") -> DataFrame:
    """The lines of the objects in ``ids`` (a column object_id).

    The ids are written out once, so whatever work they come from is not repeated when the
    lines are read again, and their range skips row groups of the scan.
    """
    wanted, seen = materialize(
        ids.select("object_id").distinct(), purpose, F.min("object_id").alias("least"), F.max("object_id").alias("most")
    )
    within = lines.where(F.col("object_id").between(seen["least"], seen["most"]))
    return within.join(wanted, "object_id", "left_semi").select(*lines.columns)


def _closing_lines(data: DataFrame, openers: DataFrame, step: int) -> DataFrame:
    """Per line that opens a quoted field: ``close``, the first later line that would close it.

    Each round looks ``step`` lines further; steps grow, so the number of rounds grows with
    the logarithm of the longest record.  Openers not closed before the next opener take that
    one's answer, as no line between them closes anything.  At a file's end, the last line counts.
    """
    rounds = []
    pending = openers.select("object_id", "line_no", F.col("line_no").alias("seen"))
    while True:
        ahead = pending.select(
            "object_id",
            F.col("line_no").alias("opener"),
            "seen",
            F.explode(F.array_distinct(F.array(_block("seen", step, 1), _block("seen", step, step)))).alias("block"),
        )
        closes = ~F.col("text").rlike(OPENS_FROM_INSIDE)
        near = (
            data.select("object_id", "line_no", "text", _block("line_no", step, 0).alias("block"))
            .join(ahead, ["object_id", "block"])
            .where((F.col("line_no") > F.col("seen")) & (F.col("line_no") <= F.col("seen") + step))
            .groupBy("object_id", F.col("opener").alias("line_no"))
            .agg(F.min(F.when(closes, F.col("line_no"))).alias("close"), F.max("line_no").alias("last"))
        )
        following = F.lead("line_no").over(Window.partitionBy("object_id").orderBy("line_no"))
        at_end = F.coalesce(F.col("last") < F.col("seen") + step, F.lit(True))
        looked = pending.join(near, ["object_id", "line_no"], "left").select(
            "object_id",
            "line_no",
            F.when(F.col("close").isNotNull() | at_end, F.coalesce("close", "last", "seen")).alias("close"),
            (F.col("seen") + step).alias("seen"),
            following.alias("following"),
        )
        open_still = F.col("close").isNull() & F.coalesce(F.col("following") > F.col("seen"), F.lit(True))
        done, counts = materialize(
            looked.withColumn("open_still", open_still), "quote-ends", F.count_if("open_still").alias("open_still")
        )
        rounds.append(done.where(~F.col("open_still")).select("object_id", "line_no", "close"))
        if not counts["open_still"]:
            break
        pending = done.where("open_still").select("object_id", "line_no", "seen")
        step *= GROWTH
    found = reduce(DataFrame.union, rounds)
    from_here = Window.partitionBy("object_id").orderBy("line_no").rowsBetween(0, Window.unboundedFollowing)
    return found.withColumn("close", F.first("close", ignorenulls=True).over(from_here))


def _block(line_no: str, step: int, offset: int) -> Column:
    return F.floor((F.col(line_no) + offset) / step)


def multi_line_members(data: DataFrame, openers: DataFrame, step: int) -> DataFrame:
    """Lines of multi-line records: object_id, line_no, record_start.

    ``openers`` are the lines that end inside a quoted field if read from a record start,
    with ``stays``: would they also end inside if read from inside one.  An opener begins a
    record unless it lies in one.  In a chain of openers that each come before the last one's
    closing line, one that stays inside leaves the state inside, and any other one turns it.
    """
    by_object = Window.partitionBy("object_id").orderBy("line_no")
    apart = F.coalesce(F.col("line_no") > F.lag("close").over(by_object), F.lit(True))
    chained = (
        _closing_lines(data, openers, step)
        .join(openers, ["object_id", "line_no"])
        .withColumn("apart", apart)
        .withColumn("run", F.count_if(F.col("apart") | F.col("stays")).over(by_object))
    )
    place = F.row_number().over(Window.partitionBy("object_id", "run").orderBy("line_no"))
    states = chained.withColumn("inside_after", place % 2 == 1)
    begins = states.withColumn("begins", F.col("apart") | ~F.lag("inside_after").over(by_object)).where("begins")
    return begins.select(
        "object_id",
        F.explode(F.sequence("line_no", "close")).alias("line_no"),
        F.col("line_no").alias("record_start"),
    )


def landing_records(lines: DataFrame) -> DataFrame:
    """CSV records of every landed object, header excluded, blank lines skipped.

    Columns: object_id, bucket, object_key, line_no (the record's first line),
    text (lines without CR joined by newline), raw (original lines joined by newline).

    Lines are records as they stand, but for those from a line that opens a quoted field
    without closing it to the line that closes it.  ``lines`` is read again to find those
    lines, so pass it as a scan: narrow it by ``lines_of`` rather than by a join.
    """
    data = data_lines(lines)
    single = data.where(F.col("text") != "").select(*ID_COLUMNS, "line_no", "text", "raw")
    text = F.col("text")
    openers, seen = materialize(
        data.where(text.contains('"') & text.rlike(OPENS_FROM_START)).select(
            "object_id", "line_no", text.rlike(OPENS_FROM_INSIDE).alias("stays")
        ),
        "open-quotes",
        F.count(F.lit(1)).alias("lines"),
    )
    if not seen["lines"]:
        return single
    step = int(data.sparkSession.conf.get(STEP_CONF, str(FIRST_STEP)))
    members, _ = materialize(multi_line_members(data, openers, step), "multi-line-members")
    assembled = (
        data.join(members, ["object_id", "line_no"])
        .groupBy("object_id", "record_start")
        .agg(
            F.first("bucket").alias("bucket"),
            F.first("object_key").alias("object_key"),
            F.array_sort(F.collect_list(F.struct("line_no", "text", "raw"))).alias("parts"),
        )
    )
    multi = assembled.select(
        *ID_COLUMNS,
        F.col("record_start").alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
        F.array_join(F.transform("parts", lambda p: p["raw"]), "\n").alias("raw"),
    )
    return single.join(members, ["object_id", "line_no"], "left_anti").select(single.columns).unionByName(multi)


def typed_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bind each record by position to the 14-column landing schema.

    Fields are untrimmed; empty, missing or unparsable fields are null; fields past
    the 14th are dropped.  ``keep`` lists record columns carried along (default:
    object_id, bucket, object_key, line_no).
    """
    keep = keep if keep is not None else [*ID_COLUMNS, "line_no"]
    fields = split_fields(F.col("text"), LANDING_COLUMNS).alias("f")
    parsed = records.select(*keep, fields)
    return parsed.select(
        *keep,
        *[parse_as(F.col(f"f.{f.name}"), f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields],
    )


def landing_typed_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every landed object: object_id, bucket, object_key, line_no, 14 columns."""
    return typed_rows(landing_records(lines))


def record_checks(records: DataFrame) -> DataFrame:
    """Per record: field_count and the landing columns whose field fails its type.

    The parsed fields are referenced once, through a lambda, so a filter on the
    result that the optimizer pushes towards the scan still parses each record once.
    """
    fields = split_fields(F.col("text"), LANDING_COLUMNS)

    def failing(parsed: Column) -> Column:
        names = [
            F.when(is_bad_field(parsed[f.name], f.dataType), F.lit(f.name))
            for f in LANDING_SCHEMA.fields
        ]
        return F.filter(F.array(*names), lambda x: x.isNotNull())

    bad = F.transform(F.array(fields), failing)[0]
    return records.select("*", field_count(F.col("text")).alias("field_count"), bad.alias("bad_columns"))


def headers(lines: DataFrame) -> DataFrame:
    """Line 0 of each object without BOM and trailing CR: object_id, bucket, object_key, header."""
    return lines.where(F.col("line_no") == 0).select(
        *ID_COLUMNS, strip_bom(strip_cr(F.col("line"))).alias("header")
    )


def ranked_artist_records(lines: DataFrame) -> DataFrame:
    """Records of all artist files, those without the rank column given an empty one."""
    header = F.col("header")
    unranked = header == ARTIST_HEADER.removeprefix(",")
    files = headers(lines).where((header == ARTIST_HEADER) | unranked).select("object_id", unranked.alias("unranked"))
    records = landing_records(lines_of(lines, files)).join(files, "object_id")
    text = F.when(F.col("unranked"), F.concat(F.lit(","), "text")).otherwise(F.col("text"))
    return records.withColumn("text", text).drop("unranked")


def header_layouts(lines: DataFrame) -> DataFrame:
    """Where each artist file keeps its columns: object_id and ``places``, one per payload column.

    An artist file's header names every payload column exactly once, in any order and among
    any others.
    """
    names = F.array(*[F.lit(c) for c in PAYLOAD_COLUMNS])
    fields = headers(lines).select("object_id", all_fields(F.col("header")).alias("names"))
    once = F.forall(names, lambda c: F.size(F.filter("names", lambda n: n == c)) == 1)
    return fields.where(once).select(
        "object_id", F.transform(names, lambda c: (F.array_position("names", c) - 1).cast("int")).alias("places")
    )


def rows_by_header(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Typed payload rows of the records of the files in ``layouts``, by their column names.

    Spark picks the join; ``layouts`` has one small row per file.
    """
    fields = records.join(layouts, "object_id").select(
        *ID_COLUMNS, "line_no", "places", all_fields(F.col("text")).alias("fields")
    )
    payload = [f for f in LANDING_SCHEMA.fields if f.name in PAYLOAD_COLUMNS]

    def field(k: int) -> Column:
        text = F.get("fields", F.get("places", k))
        return F.when(text != "", text)

    return fields.select(
        *ID_COLUMNS, "line_no", *[parse_as(field(k), f.dataType).alias(f.name) for k, f in enumerate(payload)]
    )


def artist_file_ids(lines: DataFrame) -> DataFrame:
    """Object ids whose header equals the artist header exactly."""
    return headers(lines).where(F.col("header") == ARTIST_HEADER).select("object_id")
