"""Watch the landing for areas that fall silent.

A silence begins with a sign of life that no other follows in time. Late
documents are never dropped: they can end a silence, split it or disprove it.
So instead of timers, the store keeps for each dataset and area the spells
during which answers kept coming, which merge in any order. Each micro-batch
changes spells, alerts and the stream's progress in one commit, so a restart
neither repeats an alert nor loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.ingest import parse_responses
from gridlens.operators.load import stage
from gridlens.session import new_work_dir
from gridlens.sources.store import LIFE_SIGNS, SILENCE_LOG, Store
from gridlens.sources.tables import table_path
from gridlens.streaming.stream_load import landing_stream, stream_name

#: The longest time between two signs of life that is no silence.
PATIENCE = dt.timedelta(hours=30)

WHO = ["dataset", "geo_id"]
ALERT = [*WHO, "silent_since"]


def signs_of_life(docs: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Spells of accepted answers, and the first and last document of any verdict.

    Answers in the same window of that length are never too far apart, so each
    task sums them up before the shuffle.
    """
    spell = [F.min("fetched_at").alias("heard_from"), F.max("fetched_at").alias("heard_until")]
    length = f"{int(patience.total_seconds())} seconds"
    checked = docs.groupBy(*WHO, F.window("fetched_at", length), F.col("reason").isNull().alias("accepted")).agg(*spell)
    answers = checked.where("accepted").select(*WHO, F.lit("answers").alias("kind"), "heard_from", "heard_until")
    landed = checked.select(*WHO, F.lit("landed").alias("kind"), "heard_from", "heard_until")
    return answers.unionByName(landed)


def merge_spells(spells: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Join spells that are no longer apart than allowed; all of kind 'landed' become one."""
    order = Window.partitionBy(*WHO, "kind").orderBy("heard_from", "heard_until")
    before = F.max("heard_until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("kind") != "landed") & (F.col("heard_from") > F.col("before") + F.lit(patience))
    return (spells.withColumn("before", before)
            .withColumn("begins", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("spell", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*WHO, "kind", "spell")
            .agg(F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until"))
            .select(*WHO, "kind", F.to_date("heard_from").alias("day"), "heard_from", "heard_until"))


def silences(signs: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """One row per silence: its last sign of life, when the alert is due, and
    the next sign, null if there is none yet.

    The first landed document counts as a sign whatever its verdict. The clock
    is the latest landed document of all areas, so a stopped landing raises nothing.
    """
    landed = signs.where("kind = 'landed'")
    clock = landed.agg(F.max("heard_until").alias("clock"))
    first = landed.select(*WHO, F.lit("answers").alias("kind"), "heard_from",
                          F.col("heard_from").alias("heard_until"))
    spells = merge_spells(signs.where("kind = 'answers'").drop("day").unionByName(first), patience)
    again = F.lead("heard_from").over(Window.partitionBy(*WHO).orderBy("heard_from"))
    return (spells.withColumn("heard_again", again).join(F.broadcast(clock))  # one row
            .where(F.col("clock") > F.col("heard_until") + F.lit(patience))
            .select(*WHO, F.col("heard_until").alias("silent_since"),
                    (F.col("heard_until") + F.lit(patience)).alias("alert_at"), "heard_again"))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a batch did to the alerts: raised, heard (again) or withdrawn."""
    old = before.select(*ALERT, F.struct("alert_at", "heard_again").alias("old"))
    new = after.select(*ALERT, F.struct("alert_at", "heard_again").alias("new"))
    event = (F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn")
             .when(~F.col("old.heard_again").eqNullSafe(F.col("new.heard_again")), "heard"))
    alert = F.coalesce("new", "old")
    return (old.join(new, ALERT, "full").withColumn("event", event).where("event IS NOT NULL")
            .select(*WHO, F.to_date(alert["alert_at"]).alias("day"), "silent_since",
                    alert["alert_at"].alias("alert_at"), alert["heard_again"].alias("heard_again"), "event"))


def watch_batch(store: Store, raw: DataFrame, work: str, batch_id: str, stream: str,
                patience: dt.timedelta = PATIENCE) -> bool:
    """Add one batch of landed documents; False when it was added before."""
    if store.applied(batch_id):
        return False
    version, known = store.manifest()["version"], store.read(LIFE_SIGNS)
    heard = signs_of_life(parse_responses(raw, copies=True), patience)
    signs = stage(merge_spells(known.drop("day").unionByName(heard), patience), f"{work}/signs")
    changes = alert_changes(silences(known, patience), silences(signs, patience))
    store.commit({LIFE_SIGNS: store.write_months(LIFE_SIGNS, signs, F.lit("all"))}, {}, batch_id, version,
                 {SILENCE_LOG: store.write_months(SILENCE_LOG, changes)}, stream)
    return True


def watch_silence(spark: SparkSession, landing: str, store: Store, checkpoint: str, work: str,
                  files_per_batch: int | None = None, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """Watch everything landed so far and return the alerts that stand.

    Run it again on the same store and checkpoint to take in new files only. The
    store's silence log holds each alert once, with what became of it.
    """
    name = f"silence-{stream_name(checkpoint)}"

    def add(batch: DataFrame, epoch: int) -> None:
        watch_batch(store, batch, f"{work}/batch-{epoch}", f"{name}-{epoch}", name, patience)

    (landing_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return silences(store.read(LIFE_SIGNS), patience)


def run_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for all areas and datasets whose answers failed to arrive."""
    work = new_work_dir(spark, "silence")
    return watch_silence(spark, table_path(root, "api_responses"), Store(spark, f"{work}/store"),
                         f"{work}/checkpoint", f"{work}/batches")
