"""Table specifications of the store: business columns, natural keys and the
columns whose changes are audited."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    business: tuple[tuple[str, T.DataType], ...]
    natural_key: tuple[str, ...]
    audited: tuple[str, ...]
    label: str
    measure: str

    @property
    def business_names(self) -> list[str]:
        return [n for n, _ in self.business]

    @property
    def columns(self) -> list[str]:
        return ["id", "geo_id", *self.business_names, "loaded_date", "loaded_time"]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField("id", T.LongType()), T.StructField("geo_id", T.LongType())]
        fields += [T.StructField(n, t) for n, t in self.business]
        fields += [T.StructField("loaded_date", T.DateType()),
                   T.StructField("loaded_time", T.StringType())]
        return T.StructType(fields)

    @property
    def update_schema(self) -> T.StructType:
        fields = [T.StructField("id", T.LongType()), T.StructField("geo_id", T.LongType())]
        fields += [T.StructField(n, t) for n, t in self.business]
        return T.StructType(fields)


_D, _S, _F = T.DateType(), T.StringType(), T.DoubleType()

GENERATION = TableSpec(
    "generation",
    (("day", _D), ("source", _S), ("value_mwh", _F), ("share", _F)),
    ("geo_id", "day", "source"),
    ("day", "source", "value_mwh", "share"),
    "source", "value_mwh",
)
DEMAND = TableSpec(
    "demand",
    (("day", _D), ("series", _S), ("value_mwh", _F)),
    ("geo_id", "day", "series"),
    ("day", "series", "value_mwh"),
    "series", "value_mwh",
)
EMISSIONS = TableSpec(
    "emissions",
    (("day", _D), ("series", _S), ("value", _F)),
    ("geo_id", "day", "series"),
    ("day", "series", "value"),
    "series", "value",
)
PRICES = TableSpec(
    "prices",
    (("day", _D), ("local_time", _S), ("utc_offset", _S), ("series", _S), ("price", _F)),
    ("geo_id", "day", "local_time", "utc_offset", "series"),
    ("day", "series", "price"),
    "series", "price",
)
EXCHANGES = TableSpec(
    "exchanges",
    (("day", _D), ("country", _S), ("flow", _S), ("value_mwh", _F)),
    ("geo_id", "day", "country", "flow"),
    ("day", "country", "flow", "value_mwh"),
    "country", "value_mwh",
)

FACT_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (GENERATION, DEMAND, EMISSIONS, PRICES, EXCHANGES)
}

AUDIT_LOG_SCHEMA = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("loaded_date", T.DateType()),
    T.StructField("loaded_time", T.StringType()),
])

API_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Per dataset, area and day, the fetch whose rows the store holds; the
# streaming load uses it so that a late, older fetch never replaces a newer one.
LOAD_MARKS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])

# What the silence watch remembers per dataset and area: spells of accepted
# answers without a long gap (kind 'answers') and the first and last landed
# document of any verdict (kind 'landed').
LIFE_SIGNS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("heard_from", T.TimestampType()),
    T.StructField("heard_until", T.TimestampType()),
])

# Every alert of the silence watch and what became of it: 'raised', 'heard'
# (the area answered again) or 'withdrawn' (a late document disproved it).
SILENCE_LOG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("silent_since", T.TimestampType()),
    T.StructField("alert_at", T.TimestampType()),
    T.StructField("heard_again", T.TimestampType()),
    T.StructField("event", T.StringType()),
])

# What each month adds to the published reports: one row per area and label, with
# the first of the month as its day. Amounts have the columns of their table, so a
# report reads them in place of its rows.
_SUM = T.DecimalType(38, 12)
MONTHLY_SUMS = {
    "generation": ("generation_sums", T.StructType([
        T.StructField("geo_id", T.LongType()), T.StructField("day", _D),
        T.StructField("source", _S), T.StructField("value_mwh", _SUM)])),
    "demand": ("demand_sums", T.StructType([
        T.StructField("geo_id", T.LongType()), T.StructField("day", _D),
        T.StructField("value_mwh", _SUM)])),
    "prices": ("price_sums", T.StructType([
        T.StructField("geo_id", T.LongType()), T.StructField("day", _D),
        T.StructField("band", _S), T.StructField("sum", _SUM), T.StructField("n", T.LongType()),
        T.StructField("min", _F), T.StructField("max", _F)])),
    "exchanges": ("exchange_sums", T.StructType([
        T.StructField("geo_id", T.LongType()), T.StructField("day", _D),
        T.StructField("country", _S), T.StructField("flow", _S), T.StructField("value_mwh", _SUM)])),
}

# Longest label the stored tables accept.
MAX_LABEL_LENGTH = 100
