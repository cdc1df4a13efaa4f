"""Streaming jobs over the change log.

Exact de-duplication uses Spark's streaming state (``dropDuplicates`` on the
change identity): each micro-batch looks up only its own changes in the
state store, which is partitioned by key hash and checkpointed.  Results
that must be exact under any batching and record order (current state,
hourly counts, sessions) are then maintained in versioned tables from
``foreachBatch``.  De-duplication within a delay bounds its state by record
time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelope import CHANGE_ID, NATURAL_KEY, POSITION, change_records, position
from rowtide.operators.sequence import sequence
from rowtide.streaming import tables as vt
from rowtide.streaming.landing import run_to_completion
from rowtide.session import pin_utc

STATE_COLUMNS = ["table_name", "row_key", "image", "last_op", "commit_ts", "versions"]


def new_changes(messages: DataFrame) -> DataFrame:
    """Distinct change records of a stream: each change emitted once, ever."""
    return change_records(messages).dropDuplicates(CHANGE_ID)


def _finish(query, trigger_once: bool = True) -> None:
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    else:
        run_to_completion(query)


def fold_state(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of new distinct changes into the per-key state rows.

    State rows keep deletes (``last_op = 'd'``) and their position, so an
    older change arriving later never overwrites a newer one.
    """
    rows = batch.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct("op", "after", "commit_ts", position().alias("pos")), position()).alias("_l"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*NATURAL_KEY, F.col("_l.after").alias("image"), F.col("_l.op").alias("last_op"),
             F.col("_l.commit_ts").alias("commit_ts"), F.col("_l.pos").alias("_pos"), "versions")
    if previous is not None:
        rows = previous.unionByName(rows)
    return rows.groupBy(*NATURAL_KEY).agg(
        F.max_by(F.struct("image", "last_op", "commit_ts", "_pos"), F.col("_pos")).alias("_l"),
        F.sum("versions").alias("versions"),
    ).select(*NATURAL_KEY, "_l.image", "_l.last_op", "_l.commit_ts", "_l._pos", "versions")


def maintain_current_state(messages: DataFrame, root: str, trigger: dict | None = None) -> DataFrame:
    """Keep every table's current state up to date while reading the topics.

    The state table is partitioned by a hash bucket of the natural key; each
    micro-batch folds its new changes into the buckets it touches and writes
    new versions of only those (see ``streaming.tables``), so a batch costs
    the size of its buckets, not of the whole table.  A batch replayed after
    a failure skips buckets it already wrote.  Returns the live rows.
    """
    spark = messages.sparkSession
    pin_utc(spark)
    state_path = f"{root}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        tagged = batch.select(*NATURAL_KEY, *POSITION, "op", "after", "commit_ts",
                              vt.bucket_of(*NATURAL_KEY).alias(vt.BUCKET)).persist()
        try:
            touched = sorted(r[0] for r in tagged.select(vt.BUCKET).distinct().collect())
            todo = vt.pending_buckets(s, state_path, touched, batch_id)
            if not todo:
                return
            prev = vt.read_buckets(s, state_path, todo)
            if prev is not None:
                prev = prev.drop(vt.BUCKET)
            fresh = tagged.where(F.col(vt.BUCKET).isin(todo)).drop(vt.BUCKET)
            folded = fold_state(prev, fresh)
            vt.write_buckets(folded.select("*", vt.bucket_of(*NATURAL_KEY).alias(vt.BUCKET)), state_path, batch_id)
        finally:
            tagged.unpersist()

    q = (new_changes(messages).writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(**(trigger or {"availableNow": True})).start())
    _finish(q, trigger is None)
    final = vt.read_buckets(spark, state_path)
    if final is None:
        return spark.createDataFrame([], "table_name string, row_key string, image map<string,string>, "
                                         "last_op string, commit_ts timestamp, versions bigint")
    return final.where(F.col("last_op") != "d").select(*STATE_COLUMNS)


def dedupe_within_delay(messages: DataFrame, root: str, delay_s: int = 15) -> DataFrame:
    """Each change record once, where copies lie at most ``delay_s`` seconds apart by record time.

    A batch is compared only with changes written before whose record time is
    within the delay of its own.  So the work follows the time that a batch
    spans, and a record that arrives late is still kept.  Records without a
    time are compared with all that a batch's newest record allows.
    """
    spark = messages.sparkSession
    pin_utc(spark)
    path = f"{root}/changes"
    kept = [*CHANGE_ID, "op", "commit_ts"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if batch_id in vt.committed(s, path):
            return
        earlier = vt.read_batches(s, path, up_to=batch_id - 1)
        batch.persist()
        try:
            fresh = batch.dropDuplicates(CHANGE_ID)
            if earlier is not None:
                first, last = batch.agg(F.min("recorded_us"), F.max("recorded_us")).first()
                if first is None:
                    return
                near = earlier.where(F.col("recorded_us").between(first - delay_s * 1_000_000, last + delay_s * 1_000_000))
                same = [fresh[c].eqNullSafe(near[c]) for c in CHANGE_ID]
                fresh = fresh.join(near, same, "left_anti")
            fresh.write.mode("errorifexists").parquet(vt.attempt_path(path, batch_id))
        finally:
            batch.unpersist()

    recorded = F.coalesce(F.unix_micros("timestamp"), F.lit(0)).alias("recorded_us")
    q = (change_records(messages).select(*kept, recorded).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _finish(q)
    out = vt.read_batches(spark, path)
    if out is None:
        return spark.createDataFrame([], "topic string, row_key string, binlog_file string, binlog_pos bigint, "
                                         "binlog_row int, op string, commit_ts timestamp")
    return out.select(*kept)


def hourly_change_counts(messages: DataFrame, root: str) -> DataFrame:
    """Distinct changes per table and op in tumbling one-hour commit-time windows.

    The window aggregate keeps no watermark, so no change is ever dropped as
    late; updated window counts of each batch replace their previous values
    in a versioned table.
    """
    spark = messages.sparkSession
    pin_utc(spark)
    counts = new_changes(messages).groupBy("table_name", F.window("commit_ts", "1 hour").alias("w"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    ).select("table_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op",
             "changes")
    key = ["table_name", "window_start", "op"]
    table_root = f"{root}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = vt.latest_before(batch.sparkSession, table_root, batch_id)
        merged = batch if prev is None else prev.join(batch.select(*key), key, "left_anti").unionByName(batch)
        vt.write_batch_version(merged, table_root, batch_id)

    q = (counts.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _finish(q)
    return vt.latest(spark, table_root)


SESSION_GAP_S = 30 * 60


def sessions_of(changes: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Bursts of each key's changes separated by more than ``gap_s`` seconds."""
    base = changes.select(*NATURAL_KEY, *POSITION, "commit_ts")
    seq = sequence(base, NATURAL_KEY, POSITION, "binlog_file", carry=["commit_ts"])
    gap = F.unix_micros("commit_ts") - F.unix_micros(F.col("prev.commit_ts"))
    starts = seq.select(*base.columns, (F.col("prev").isNull() | (gap > gap_s * 1_000_000)).alias("_start"))
    numbered = sequence(starts, NATURAL_KEY, POSITION, "binlog_file", counts={"_session": F.col("_start")})
    return numbered.groupBy(*NATURAL_KEY, "_session").agg(
        F.min("commit_ts").alias("session_start"),
        (F.max("commit_ts") + F.expr(f"INTERVAL {gap_s} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("changes"),
    ).drop("_session")


def update_sessions(messages: DataFrame, root: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Session windows of each row's changes, kept exact under any batching.

    New distinct changes are appended to a change log partitioned by key
    bucket; sessions of the buckets a batch touched are recomputed from
    those buckets' log and written as their new version, so a late change
    that bridges two sessions merges them.  Work per batch is bounded by
    the touched buckets; a replayed batch writes identical new versions.
    """
    spark = messages.sparkSession
    pin_utc(spark)
    log_path, table_path = f"{root}/log", f"{root}/sessions"
    cols = [*NATURAL_KEY, *POSITION, "commit_ts"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        tagged = batch.select(*cols, vt.bucket_of(*NATURAL_KEY).alias(vt.BUCKET)).persist()
        try:
            touched = sorted(r[0] for r in tagged.select(vt.BUCKET).distinct().collect())
            if batch_id not in vt.committed(s, log_path):
                tagged.repartition(F.col(vt.BUCKET)).write.mode("errorifexists").partitionBy(vt.BUCKET).parquet(
                    vt.attempt_path(log_path, batch_id))
        finally:
            tagged.unpersist()
        todo = vt.pending_buckets(s, table_path, touched, batch_id)
        if not todo:
            return
        log = vt.read_batches(s, log_path, up_to=batch_id, buckets=todo)
        fresh = sessions_of(log.drop(vt.BUCKET), gap_s)
        vt.write_buckets(fresh.select("*", vt.bucket_of(*NATURAL_KEY).alias(vt.BUCKET)), table_path, batch_id)

    q = (new_changes(messages).select(*cols).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    _finish(q)
    out = vt.read_buckets(spark, table_path)
    if out is None:
        return spark.createDataFrame([], "table_name string, row_key string, session_start timestamp, "
                                         "session_end timestamp, changes bigint")
    return out.drop(vt.BUCKET)


def quarantine_stream(messages: DataFrame, quarantine: str, decoded_out: str, checkpoint: str) -> None:
    """Divert undecodable records to a quarantine table; the stream keeps going.

    A record is quarantined when its value is present and its bytes are not
    valid UTF-8 (``bad_utf8``) or it holds no JSON object (``not_json``).
    Tombstones and schema-change records pass through.  Both tables are
    written from one ``foreachBatch``.  Each reads the batch's records anew:
    decoded ones take many times the space of the files that they come from.
    """
    from rowtide.operators.envelope import decode_messages

    pin_utc(messages.sparkSession)
    bad_utf8 = F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string"))
    is_schema_change = ~F.col("tombstone") & ~F.col("corrupt") & F.col("op").isNull()
    reason = F.when(bad_utf8 & ~is_schema_change, F.lit("bad_utf8")).when(F.col("corrupt"), F.lit("not_json"))
    marked = decode_messages(messages).select("*", reason.alias("reason"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "value", "reason"
        ).write.mode("errorifexists").parquet(vt.attempt_path(quarantine, batch_id))
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(
            vt.attempt_path(decoded_out, batch_id))

    q = (marked.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _finish(q)
