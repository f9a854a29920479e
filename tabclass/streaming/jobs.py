"""Structured Streaming jobs over arriving files.

Every job reads a folder of arriving Parquet (or line) files with a declared
schema, keeps its progress in a checkpoint folder, and writes to a sink that
is exactly-once under restarts:

* append-only outputs use Spark's file sink, whose commit log makes a
  replayed micro-batch invisible;
* small tables of totals are carried on from batch to batch: each micro-batch writes
  them anew as one part (``batch=<id>``) from the part before, so a replayed batch
  replaces its own part and counts nothing twice;
* tables updated by key are cut into buckets, and each micro-batch writes the buckets
  that it changes as one version, which counts once it is whole.

Redelivered transactions are dropped by ``txn_id`` against all earlier ones,
without a watermark: however late a row is, it is kept or counted, and results do
not depend on where micro-batches end. The keys are state; on large feeds set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps them on disk.
``drain`` runs a query with ``availableNow`` so it processes what has arrived
and stops; running it again resumes from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabclass.columns import FEEDBACK_SCHEMA, KEY, LABEL, LINES_SCHEMA, SCORE_LOG_SCHEMA, TXN_COLUMNS, TXN_SCHEMA
from tabclass.functions.numbers import utc_date
from tabclass.operators.cleaning import dedupe_txns, features_finite
from tabclass.operators.reports import cast_report_labels, current_labels
from tabclass.runtime import committed_parts, rename_folder
from tabclass.sources import landing

FILES_PER_BATCH = 1_000
LATE_CLOSE = "2 hours"
LABEL_BUCKETS = 64
END = 10**12 - 1  # the part that ends a table, after those of all micro-batches


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def deduped_txns(stream: DataFrame) -> DataFrame:
    """Each txn_id once across micro-batches and restarts."""
    return stream.dropDuplicates([KEY])


# ------------------------------------------------- tables that streams keep


def last_part(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest part of a table of totals, or the newest of an earlier batch."""
    parts = [b for b in committed_parts(spark, table_dir, "batch") if before is None or int(b) < before]
    return spark.read.schema(schema).parquet(f"{table_dir}/batch={parts[-1]}") if parts else spark.createDataFrame([], schema)


def write_part(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write what a micro-batch adds or carries on; a replay replaces its own part."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")


def read_buckets(spark: SparkSession, table_dir: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a keyed table: of each bucket (or each of ``buckets``), its
    newest version."""
    newest = {}
    for version in committed_parts(spark, table_dir, "version"):
        newest |= dict.fromkeys(map(int, committed_parts(spark, f"{table_dir}/version={version}", "bucket")), version)
    paths = [f"{table_dir}/version={v}/bucket={b}" for b, v in newest.items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, table_dir: str, key: str, version: int, buckets: int) -> None:
    """Write ``rows``, all those of the buckets they fall into, as one version."""
    unfinished = f"{table_dir}/_writing-{uuid.uuid4().hex}"
    rows.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(unfinished)
    rename_folder(rows.sparkSession, unfinished, f"{table_dir}/version={version:012d}")


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


# -------------------------------------------------------------- the jobs


def clean_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the clean training table current from the arriving feed."""
    stream = read_stream(spark, source_dir, TXN_SCHEMA, files_per_batch)
    clean = deduped_txns(stream.where(features_finite() & F.col(LABEL).isin(0.0, 1.0)))
    q = (
        clean.select(*TXN_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_dir)
    )
    drain(q)
    return spark.read.parquet(sink_dir)


def score_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, probability: Column, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Score each arriving transaction once with ``probability`` (built from a
    saved model before the stream starts)."""
    stream = read_stream(spark, source_dir, TXN_SCHEMA, files_per_batch)
    scorable = deduped_txns(stream.where(features_finite()))
    scored = scorable.select(KEY, "event_ts", probability.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    )
    q = (
        scored.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink_dir)
    )
    drain(q)
    return spark.read.parquet(sink_dir)


HOURS = "window_start timestamp, window_end timestamp, n_txn long, n_fraud long, amount_sum double"
LATE = "window_start timestamp, window_end timestamp, n_late long"


def hourly_monitor(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH, ended: bool = False
) -> DataFrame:
    """Per UTC hour of the charge: counted transactions, frauds and amount, and the
    transactions that arrived two hours or more after the hour ended.

    The feed is read in the order of ``ingest_ts``. Once a row arrives two hours after an
    hour's end, that hour's counts are final and are added to the table ``hours``, once.
    Until then they are carried on in ``open``, which holds a few hours only. Late rows may
    come for ever, so their totals are a table of their own, ``late``. A row that arrives out
    of order after its hour was written counts as late, too. With ``ended``, no rows follow,
    so the hours still open are final and are written as well.

    Returns all hours; those still open are given as they stand."""
    hours_dir, open_dir, late_dir = (f"{table_dir}/{name}" for name in ("hours", "open", "late"))
    sums = ["n_txn", "n_fraud", "amount_sum"]
    window = ["window_start", "window_end"]
    final_at = F.col("window_end") + F.expr(f"INTERVAL {LATE_CLOSE}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = last_part(spark, open_dir, f"{HOURS}, seen timestamp", batch_id)
        seen = before.agg(F.max("seen")).first()[0]
        rows = batch.withColumn("w", F.window("event_ts", "1 hour")).withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")})
        late = (F.col("ingest_ts") >= final_at) | F.coalesce(final_at <= F.lit(seen).cast("timestamp"), F.lit(False))
        new = rows.withColumn("late", late).groupBy(*window).agg(
            F.count_if(~F.col("late")).alias("n_txn"),
            F.count_if(~F.col("late") & (F.col(LABEL) == 1.0)).alias("n_fraud"),
            F.sum(F.when(~F.col("late"), F.col("Amount"))).alias("amount_sum"),
            F.count_if(F.col("late")).alias("n_late"),
            F.max("ingest_ts").alias("seen"),
        ).persist()
        seen = max(filter(None, [seen, new.agg(F.max("seen")).first()[0]]), default=None)
        counted = before.where("n_txn > 0").drop("seen").unionByName(new.where("n_txn > 0").select(*window, *sums))
        counted = counted.groupBy(*window).agg(*(F.sum(c).alias(c) for c in sums)).withColumn("seen", F.lit(seen).cast("timestamp")).persist()
        final = final_at <= F.col("seen")
        write_part(counted.where(final).drop("seen"), hours_dir, batch_id)
        # The time seen so far is carried on even when no hour is open.
        mark = spark.createDataFrame([(None, None, 0, 0, None, seen)], f"{HOURS}, seen timestamp")
        write_part(counted.where(~final).unionByName(mark), open_dir, batch_id)
        late_rows = last_part(spark, late_dir, LATE, batch_id).unionByName(new.where("n_late > 0").select(*window, "n_late"))
        write_part(late_rows.groupBy(*window).agg(F.sum("n_late").alias("n_late")), late_dir, batch_id)
        counted.unpersist()
        new.unpersist()

    columns = ["event_ts", "ingest_ts", LABEL, "Amount"]
    q = (
        deduped_txns(read_stream(spark, source_dir, TXN_SCHEMA, files_per_batch)).select(*columns)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    still_open = last_part(spark, open_dir, HOURS).where("n_txn > 0")
    if ended:
        write_part(still_open, hours_dir, END)
        still_open = still_open.limit(0)
    written = spark.read.schema(HOURS).parquet(hours_dir).drop("batch") if committed_parts(spark, hours_dir, "batch") else still_open.limit(0)
    hours = written.unionByName(still_open)
    zero = F.lit(0).cast("long")
    return hours.join(last_part(spark, late_dir, LATE), window, "full").select(
        *window, F.coalesce("n_txn", zero).alias("n_txn"), F.coalesce("n_fraud", zero).alias("n_fraud"), "amount_sum", F.coalesce("n_late", zero).alias("n_late")
    )


LABELS = f"{KEY} long, label double, label_source string, feedback_id long, label_ts timestamp, n_reports long"


def label_merge(
    spark: SparkSession, feedback_dir: str, card_txns: DataFrame, table_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
    buckets: int = LABEL_BUCKETS,
) -> DataFrame:
    """Apply arriving fraud reports to the current-label table and return it.

    The table starts as the feed's labels, one row per transaction. Per transaction the
    stream's state keeps the winning report (latest reported_ts, ties to the larger
    feedback_id) and the report count, so arrival order does not matter; redelivered
    reports are dropped by feedback_id first. Each micro-batch puts the winners that
    changed into the table by writing their buckets anew. Use as many ``buckets`` as
    leave each a file of usual size."""
    stream = read_stream(spark, feedback_dir, FEEDBACK_SCHEMA, files_per_batch)
    valid = cast_report_labels(stream).where(F.col("label").isin(0.0, 1.0)).dropDuplicates(["feedback_id"])
    winners = valid.groupBy(KEY).agg(
        F.max(F.struct("reported_ts", "feedback_id", "label")).alias("w"),
        F.count(F.lit(1)).cast("long").alias("n_reports"),
    )
    if not committed_parts(spark, table_dir, "version"):
        write_buckets(current_labels(dedupe_txns(card_txns.select(KEY, LABEL)), winners_of_none(spark)), table_dir, KEY, 0, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if f"{version:012d}" in committed_parts(spark, table_dir, "version"):
            return  # written before a restart
        changed = batch.select(KEY, F.col("w").alias("new"), F.col("n_reports").alias("n_new")).persist()
        touched = [r.bucket for r in changed.select(bucket_of(KEY, buckets).alias("bucket")).distinct().collect()]
        rows = read_buckets(spark, table_dir, LABELS, touched).join(changed, KEY, "left")
        is_new = F.col("new").isNotNull()
        values = {
            "label": F.col("new.label"), "label_source": F.lit("feedback"), "feedback_id": F.col("new.feedback_id"),
            "label_ts": F.col("new.reported_ts"), "n_reports": F.col("n_new"),
        }
        rows = rows.select(KEY, *(F.when(is_new, new).otherwise(F.col(name)).alias(name) for name, new in values.items()))
        if touched:
            write_buckets(rows, table_dir, KEY, version, buckets)
        changed.unpersist()

    q = (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return read_buckets(spark, table_dir, LABELS)


def winners_of_none(spark: SparkSession) -> DataFrame:
    """The winning reports before any has arrived."""
    return spark.createDataFrame([], f"{KEY} long, w struct<reported_ts: timestamp, feedback_id: long, label: double>, n_reports long")


DAILY = "model_id string, day date, n long, tp long, fp long, fn long, tn long"


def daily_confusion(
    spark: SparkSession, score_dir: str, card_txns: DataFrame, table_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily confusion counts per scorer, current after each micro-batch.

    The state keeps each (transaction, scorer)'s scores with the time of the micro-batch
    that brought them, mostly one or two. So a batch knows the current score before and
    after it: the one leaves its day's counts and the other joins its own. Only these
    signed changes are counted and added to the table before them."""
    labels = card_txns.select(KEY, LABEL).where(F.col(LABEL).isin(0.0, 1.0)).dropDuplicates([KEY])
    stream = read_stream(spark, score_dir, SCORE_LOG_SCHEMA, files_per_batch).where(F.col("score").isNotNull())
    scores = stream.withColumn("arrived", F.current_timestamp()).groupBy(KEY, "model_id").agg(
        F.collect_list(F.struct("scored_ts", "score_id", "score", "arrived")).alias("scores")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = F.array_max(F.transform("scores", lambda s: s["arrived"]))
        pairs = batch.withColumn("now", now).select(
            KEY, "model_id", F.array_max("scores").alias("after"), F.array_max(F.filter("scores", lambda s: s["arrived"] < F.col("now"))).alias("before")
        )
        sides = [F.struct(F.col(f"{side}.scored_ts"), F.col(f"{side}.score"), F.lit(sign).alias("sign")) for side, sign in (("after", 1), ("before", -1))]
        changes = pairs.where(~F.col("after").eqNullSafe(F.col("before"))).select(KEY, "model_id", F.inline(F.array(*sides))).where("score IS NOT NULL")
        counts = last_part(spark, daily_dir, DAILY, batch_id).unionByName(daily_counts(changes, labels))
        counts = counts.groupBy("model_id", "day").agg(*(F.sum(c).alias(c) for c in ("n", "tp", "fp", "fn", "tn")))
        write_part(counts.where("n > 0"), daily_dir, batch_id)

    daily_dir = f"{table_dir}/daily"
    q = (
        scores.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return last_part(spark, daily_dir, DAILY)


def daily_counts(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts by scorer and day of ``changes``, whose ``sign`` says whether a
    score joins its day or leaves it."""
    y, pred = F.col(LABEL) == 1.0, F.col("score") > 0.5
    cells = {"n": F.lit(True), "tp": y & pred, "fp": ~y & pred, "fn": y & ~pred, "tn": ~y & ~pred}
    days = changes.join(labels, KEY).groupBy("model_id", utc_date(F.col("scored_ts")).alias("day"))
    return days.agg(*(F.sum(F.when(cell, F.col("sign")).otherwise(0)).alias(name) for name, cell in cells.items()))


def landing_parse_stream(
    spark: SparkSession, lines_dir: str, parsed_dir: str, quarantine_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> tuple[DataFrame, DataFrame]:
    """Parse arriving delivered files, however their lines are spread over
    stored files and micro-batches. A file's first line says how to read the
    others, so lines that arrive before it are held back, and first lines are
    kept for the lines still to come. Each micro-batch writes its rows under
    ``batch=<id>``, so a replayed batch replaces its own output. Lines whose file
    has no first line so far are read as they stand in the returned tables only."""
    heads_dir, held_dir = f"{parsed_dir}-heads", f"{parsed_dir}-held"

    def earlier(folder: str, batch_id: int, last_only: bool) -> DataFrame:
        parts = [b for b in committed_parts(spark, folder, "batch") if int(b) < batch_id]
        parts = [f"{folder}/batch={b}" for b in (parts[-1:] if last_only else parts)]
        return spark.read.schema(LINES_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LINES_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id:012d}"
        lines = batch.unionByName(earlier(held_dir, batch_id, True)).persist()
        new_heads = lines.where("line_no = 1")
        known = earlier(heads_dir, batch_id, False).join(lines.select("batch_id").distinct(), "batch_id", "left_semi").select(*lines.columns)
        ready = new_heads.select("batch_id").unionByName(known.select("batch_id")).distinct()
        context = lines.join(ready, "batch_id", "left_semi").select(*lines.columns).unionByName(known)
        classified = landing.classify_lines(context).join(known.select("line_id"), "line_id", "left_anti").persist()
        parsed, quarantined = landing.split_classified(classified)
        parsed.write.mode("overwrite").parquet(f"{parsed_dir}/{name}")
        quarantined.write.mode("overwrite").parquet(f"{quarantine_dir}/{name}")
        new_heads.write.mode("overwrite").parquet(f"{heads_dir}/{name}")
        lines.join(ready, "batch_id", "left_anti").select(*lines.columns).write.mode("overwrite").parquet(f"{held_dir}/{name}")
        classified.unpersist()
        lines.unpersist()

    q = (
        read_stream(spark, lines_dir, LINES_SCHEMA, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    waiting = landing.split_classified(landing.classify_lines(earlier(held_dir, 1 << 62, True)))
    stored = [spark.read.parquet(folder) for folder in (parsed_dir, quarantine_dir)]
    parsed, quarantined = (s.select(*w.columns).unionByName(w) for s, w in zip(stored, waiting))
    return parsed, quarantined
