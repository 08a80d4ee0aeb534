"""Checking and flattening of landed API documents.

A landed document is one fetch: dataset, area, requested window, fetch time,
HTTP status and the JSON body. Each body is parsed once, with a minimal
schema, into one row per document carrying its verdict and an array of its
points; the points are exploded only after that, so the parse is never
repeated by a later filter. Exact duplicate landings (same response_id) are
dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.expressions import capitalize_first
from gridlens.schemas import MAX_LABEL_LENGTH

POINT = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("percentage", T.StringType()),
])
FLOW_ELEMENT = T.StructType([T.StructField("attributes", T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("values", T.ArrayType(POINT)),
]))])
ELEMENT = T.StructType([T.StructField("attributes", T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("values", T.ArrayType(POINT)),
    T.StructField("content", T.ArrayType(FLOW_ELEMENT)),
]))])
DOCUMENT = T.StructType([
    T.StructField("included", T.ArrayType(ELEMENT)),
    T.StructField("_corrupt_record", T.StringType()),
])
# A body is parsed as the first of two array elements; the second one holds a mark.
MARKED_DOCUMENTS = T.ArrayType(T.StructType([
    T.StructField("included", T.ArrayType(ELEMENT)),
    T.StructField("mark", T.LongType()),
]))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One flattened point of any dataset: the element title (source, series or
# country), the flow title for exchanges, and the point itself.
FLAT_POINT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("flow", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("percentage", T.DoubleType()),
])

# Local timestamp layout of a point: yyyy-MM-ddTHH:mm:ss.SSS followed by the
# UTC offset.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}$"
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
OFFSET_PATTERN = r"^[+-]\d{2}:\d{2}$"

META = ["response_id", "dataset", "geo_id", "window_start", "window_end", "fetched_at", "status"]


# Copied documents whose places may be broadcast, about 40 bytes each.
MAX_COPIED = 1 << 20


def _has_places(raw: DataFrame) -> bool:
    """Whether rows are read straight from files that number them, as Parquet does."""
    hidden = raw._jdf.queryExecution().analyzed().metadataOutput()
    return any("row_index" in hidden.apply(i).dataType().catalogString() for i in range(hidden.size()))


def dedupe_responses(raw: DataFrame) -> DataFrame:
    """One row per response_id; landings with the same id are exact copies.

    Copies in files are found by id and place alone, so no body is shuffled
    unless more than MAX_COPIED documents landed twice.
    """
    if not _has_places(raw):
        return raw.dropDuplicates(["response_id"])
    place = F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    copied = (raw.groupBy(F.col("response_id").alias("_copied"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
              .where("_n > 1").drop("_n"))
    if copied.count() > MAX_COPIED:
        return raw.dropDuplicates(["response_id"])
    placed = raw.withColumn("_place", place)
    return (placed.join(F.broadcast(copied), F.col("response_id").eqNullSafe(F.col("_copied")), "left")
            .where("_first IS NULL OR _place = _first").select(*raw.columns))


def _size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _bad_point(p: Column) -> Column:
    return p.isNull() | p["datetime"].isNull() | ~p["datetime"].rlike(DATETIME_PATTERN)


def _no_title(e: Column) -> Column:
    return e.isNull() | e["attributes"].isNull() | e["attributes"]["title"].isNull()


def _empty_points() -> Column:
    return F.array().cast(T.ArrayType(FLAT_POINT))


def _flat(label: Column, flow: Column, p: Column) -> Column:
    return F.struct(label.alias("label"), flow.alias("flow"), p["datetime"].alias("datetime"),
                    p["value"].try_cast("double").alias("value"),
                    p["percentage"].try_cast("double").alias("percentage"))


def _series_points(included: Column) -> Column:
    """All points of all elements, labelled with their element's title."""
    per_element = F.transform(included, lambda e: F.coalesce(
        F.transform(e["attributes"]["values"],
                    lambda p: _flat(e["attributes"]["title"], F.lit(None).cast("string"), p)),
        _empty_points()))
    return F.coalesce(F.flatten(per_element), _empty_points())


def _exchange_points(included: Column) -> Column:
    """All points of all flows of all countries: country title capitalised
    on its first letter only, flow title as sent."""
    def per_country(c: Column) -> Column:
        country = capitalize_first(c["attributes"]["title"])
        per_flow = F.transform(c["attributes"]["content"], lambda f: F.coalesce(
            F.transform(f["attributes"]["values"],
                        lambda p: _flat(country, f["attributes"]["title"], p)),
            _empty_points()))
        return F.coalesce(F.flatten(per_flow), _empty_points())
    return F.coalesce(F.flatten(F.transform(included, per_country)), _empty_points())


def _with_mark(body: Column, mark: str, schema: str | T.ArrayType) -> Column:
    """The array [body, mark]. It has two elements and ends with the mark only
    if the body is one JSON value: text after the value breaks the array or
    moves the mark, which follows from the body and so cannot stand in it."""
    marked = F.concat(F.lit("["), body, F.lit(","), F.format_string(mark, F.xxhash64(body)), F.lit("]"))
    return F.from_json(marked, schema, STRICT_JSON)


def _is_json(body: Column) -> Column:
    """Whether a body is one JSON value of any kind, repeated keys allowed."""
    values = _with_mark(body, "%d", "array<string>")
    return F.coalesce((F.size(values) == 2) & (values[1] == F.xxhash64(body).cast("string")),
                      F.lit(False))


def _misfit(body: Column) -> Column:
    """Whether some part of a JSON body has another type than a document has there."""
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt_record"}
    return F.from_json(body, DOCUMENT, options)["_corrupt_record"].isNotNull()


def parse_responses(raw: DataFrame, copies: bool = False) -> DataFrame:
    """One row per distinct document with its verdict, or per landed document
    with copies, which saves looking for them.

    Columns: the landing metadata, `reason` (null when accepted, else the
    first failing rule: 'status', 'blank', 'json', 'shape'), `points` (point
    count of an accepted document, null when rejected), `body` (kept for
    rejected documents only, for the quarantine) and `pts`, the array of
    flattened points of an accepted document. Only documents that the first
    parse leaves in doubt are parsed again.
    """
    body = F.col("body")
    docs = (raw if copies else dedupe_responses(raw)).select(
        *META, "body", _with_mark(body, '{"mark":%d}', MARKED_DOCUMENTS).alias("parsed"))
    included = F.col("parsed")[0]["included"]
    whole = F.coalesce((F.size("parsed") == 2) & (F.col("parsed")[1]["mark"] == F.xxhash64(body)),
                       F.lit(False))
    is_exchange = F.col("dataset") == F.lit("exchanges")
    shape_series = (_any(included, _no_title)
                    | _any(included, lambda e: _any(e["attributes"]["values"], _bad_point)))
    shape_exchange = (_any(included, _no_title)
                      | _any(included, lambda e: _any(e["attributes"]["content"], _no_title))
                      | _any(included, lambda e: _any(e["attributes"]["content"], lambda f: _any(
                          f["attributes"]["values"], _bad_point))))
    # A part of another type reads as null, like a missing one.
    gaps = included.isNull() | F.when(is_exchange, _any(included, lambda e: (
        e["attributes"]["content"].isNull()
        | _any(e["attributes"]["content"], lambda f: f["attributes"]["values"].isNull())))
    ).otherwise(_any(included, lambda e: e["attributes"]["values"].isNull()))
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), "status")
              .when(body.isNull() | body.rlike(r"^\s*$"), "blank")
              .when(~whole, F.when(~_is_json(body), "json").when(body.rlike(r"^\s*\{"), "shape"))
              .when(F.when(is_exchange, shape_exchange).otherwise(shape_series), "shape")
              .when(gaps, F.when(body.rlike(r"^\s*\{") & _misfit(body), "shape")))
    pts = F.when(is_exchange, _exchange_points(included)).otherwise(_series_points(included))
    checked = docs.select(*META, "body", reason.alias("reason"), pts.alias("_pts"))
    return checked.select(
        *META, "reason",
        F.when(F.col("reason").isNull(), F.size("_pts").cast("bigint")).alias("points"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        F.when(F.col("reason").isNull(), F.col("_pts")).alias("pts"))


def check_responses(parsed: DataFrame) -> DataFrame:
    """The verdict of every distinct document."""
    return parsed.select("response_id", "dataset", "geo_id", "window_start", "window_end",
                         "status", "reason", "points")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected documents with their reason and body."""
    return parsed.filter(F.col("reason").isNotNull()).select(*META, "reason", "body")


def flat_points(parsed: DataFrame) -> DataFrame:
    """One row per point of every accepted document, with the local day,
    time of day and UTC offset sliced from its timestamp text (never shifted
    to UTC)."""
    # An outer explode keeps the null filter above it; below it, Spark would parse again.
    p = parsed.select(*META, F.explode_outer("pts").alias("p")).filter(F.col("p").isNotNull())
    dt = F.col("p.datetime")
    return p.select(
        *META,
        F.try_to_date(F.substring(dt, 1, 10), "yyyy-MM-dd").alias("day"),
        F.substring(dt, 1, 10).alias("day_text"),
        F.substring(dt, 12, 8).alias("local_time"),
        F.substring(dt, -6, 6).alias("utc_offset"),
        F.col("p.label").alias("label"),
        F.col("p.flow").alias("flow"),
        F.col("p.value").alias("value"),
        F.col("p.percentage").alias("percentage"))


# Columns of each dataset's flattened rows, mapped from the generic point.
FLATTENED_COLUMNS = {
    "generation": [("day", "day"), ("source", "label"), ("value_mwh", "value"),
                   ("share", "percentage")],
    "demand": [("day", "day"), ("series", "label"), ("value_mwh", "value")],
    "emissions": [("day", "day"), ("series", "label"), ("value", "value")],
    "prices": [("day", "day"), ("local_time", "local_time"), ("utc_offset", "utc_offset"),
               ("series", "label"), ("price", "value")],
    "exchanges": [("day", "day"), ("country", "label"), ("flow", "flow"),
                  ("value_mwh", "value")],
}


def shape_points(points: DataFrame, dataset: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flattened points of one dataset with that dataset's column names."""
    cols = [F.col(src).alias(dst) for dst, src in FLATTENED_COLUMNS[dataset]]
    return points.filter(F.col("dataset") == dataset).select(
        "response_id", "geo_id", "fetched_at", *cols, *extra)


def flatten(parsed: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of one dataset's accepted documents."""
    return shape_points(flat_points(parsed.filter(F.col("dataset") == dataset)), dataset)


def conform_reason(points: DataFrame) -> Column:
    """First column rule a flattened point breaks, null when it conforms:
    'label', 'day', 'time' (prices), 'offset' (prices)."""
    is_prices = F.col("dataset") == "prices"
    bad_label = (F.col("label").isNull() | (F.length("label") > MAX_LABEL_LENGTH)
                 | ((F.col("dataset") == "exchanges")
                    & (F.col("flow").isNull() | (F.length("flow") > MAX_LABEL_LENGTH))))
    bad_day = F.col("day").isNull() | (F.date_format("day", "yyyy-MM-dd") != F.col("day_text"))
    bad_time = is_prices & ~F.coalesce(F.col("local_time").rlike(TIME_PATTERN), F.lit(False))
    bad_offset = is_prices & ~F.coalesce(F.col("utc_offset").rlike(OFFSET_PATTERN), F.lit(False))
    return (F.when(bad_label, "label").when(bad_day, "day")
            .when(bad_time, "time").when(bad_offset, "offset"))


def conform_summary(points: DataFrame) -> DataFrame:
    """Number of flattened points per dataset and conformance reason."""
    return (points.withColumn("reason", conform_reason(points))
            .groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("points")))
