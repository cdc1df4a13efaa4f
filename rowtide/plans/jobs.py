"""Queries about the job table: lifecycle, health, landing checks, failure model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.convert import (
    epoch_micros_timestamp,
    epoch_millis_timestamp,
    int_value,
    iso_timestamp,
    millis_to_timestamp,
    utc_literal,
)
from rowtide.operators import state as st
from rowtide.operators.rows import JOB_COLUMNS, typed_job_columns
from rowtide.operators.sequence import sequence
from rowtide.plans.common import CURRENT_STATE_SQL, DECODED_RECORDS_SQL, decoded, distinct_table_changes, iso_sql, table_changes
from rowtide.plans.state import PERIOD_END, PERIOD_START
from rowtide.session import materialize

JOB_TABLE = "ops.job"
JOB_TOPIC = "mysqlsrv.ops.job"
FINISHED = ["success", "failed", "shutdown"]


def typed_job_state(state: DataFrame) -> DataFrame:
    """Current job rows typed like the landed table (id int, ISO times)."""
    return state.where(F.col("table_name") == JOB_TABLE).select(*typed_job_columns("image"))


def current_jobs(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Current job rows; copies of a change have the same image, so they need not be told apart."""
    d = table_changes(spark, tables_dir, JOB_TABLE)
    state = st.state_as_of(d, as_of) if as_of else st.current_state(d)
    return typed_job_state(state)


def job_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time of each finished job, from its current row."""
    jobs = current_jobs(spark, tables_dir)
    secs = (F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(1_000_000.0)
    return jobs.where(
        F.col("state").isin(FINISHED) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("id", "dag_id", "state", "hostname", secs.cast("double").alias("duration_s"))


def exact_medians(rows: DataFrame, key: list[str], value: str) -> DataFrame:
    """``key, median``: the exact median of a whole-number column; the mean of the middle two if their count is even.

    Equal values are counted first.  Ranks then add up along the sorted values in
    slices of about an hour of microseconds, so no task holds a huge group.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count("*").alias("n"))
    counted = materialize(counted.withColumn("_slice", F.expr(f"{value} div 3600000000")), "counted-values")
    ranked = sequence(counted, key, [value], "_slice", sums={"upto": F.col("n")})
    total = counted.groupBy(*key).agg(F.sum("n").alias("total"))
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = ranked.join(total, key).where(holds(low) | holds(high))
    return middle.groupBy(*key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def dag_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per DAG and UTC day: jobs started, succeeded and failed, and their median and longest run time."""
    state = st.current_state(distinct_table_changes(spark, tables_dir, JOB_TABLE))
    moment = lambda name: F.coalesce(iso_timestamp(F.col("image")[name]), epoch_millis_timestamp(F.col("image")[name]))
    jobs = state.select(F.col("image")["dag_id"].alias("dag_id"), F.col("image")["state"].alias("state"), moment("start_date").alias("start"), moment("end_date").alias("end"))
    took = F.when(F.col("state").isin("success", "failed"), F.unix_micros("end") - F.unix_micros("start"))
    jobs = jobs.where("dag_id is not null and start is not null").select("dag_id", F.to_date("start").alias("run_date"), "state", took.alias("took"))
    jobs, day = materialize(jobs, "started-jobs"), ["dag_id", "run_date"]
    report = jobs.groupBy(*day).agg(
        F.count("*").alias("jobs"), F.count_if(F.col("state") == "success").alias("succeeded"), F.count_if(F.col("state") == "failed").alias("failed"),
        (F.max("took") / 1e6).alias("max_s"),
    )
    medians = exact_medians(jobs, day, "took")
    return report.join(medians, day, "left").select(*day, "jobs", "succeeded", "failed", (F.col("median") / 1e6).alias("median_s"), "max_s")


def scheduler_outages(spark: SparkSession, tables_dir: str, limit_s: int = 1800) -> DataFrame:
    """Periods of more than ``limit_s`` seconds in which no job scheduler gave a heartbeat.

    Heartbeats follow each other in time across all schedulers.  Neighbours are
    found inside each hour first, then between the hours' first and last ones, so
    that only one row an hour has to pass through a single task.
    """
    image = F.col("after")
    beat = F.coalesce(iso_timestamp(image["latest_heartbeat"]), epoch_millis_timestamp(image["latest_heartbeat"]))
    beats = table_changes(spark, tables_dir, JOB_TABLE).where(image["job_type"] == "SchedulerJob").select(beat.alias("beat"))
    beats = beats.where("beat is not null").distinct().withColumn("hour", F.date_trunc("hour", "beat"))
    beats = materialize(beats, "heartbeats")
    inside = beats.select(F.lag("beat").over(Window.partitionBy("hour").orderBy("beat")).alias("outage_start"), F.col("beat").alias("outage_end"))
    hours = beats.groupBy("hour").agg(F.min("beat").alias("first"), F.max("beat").alias("last"))
    between = hours.select(F.lag("last").over(Window.orderBy("hour")).alias("outage_start"), F.col("first").alias("outage_end"))
    silent = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / 1e6
    return inside.union(between).withColumn("silent_s", silent).where(F.col("silent_s") > limit_s)


def zombie_jobs(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 5, 31),
                limit_s: int = 300) -> DataFrame:
    """Jobs still shown running whose heartbeat stopped long before ``as_of``."""
    jobs = current_jobs(spark, tables_dir, as_of)
    at = utc_literal(as_of)
    silent = (F.unix_micros(at) - F.unix_micros("latest_heartbeat")) / F.lit(1_000_000.0)
    return jobs.where(
        (F.col("state") == "running") & (F.col("latest_heartbeat").isNull() | (silent > limit_s))
    ).select("id", "job_type", "hostname", "latest_heartbeat", silent.cast("double").alias("silent_s"))


def jobs_running_per_hour(spark: SparkSession, tables_dir: str, start: datetime = PERIOD_START,
                          end: datetime = PERIOD_END) -> DataFrame:
    """Jobs running in each UTC hour of ``[start, end)``.

    Each job adds +1 at its first hour and -1 after its last; a running sum
    over the hours (one row per hour, so a single small window) gives the
    count.  Long jobs cost two rows, never one row per hour.
    """
    jobs = current_jobs(spark, tables_dir).where(F.col("start_date").isNotNull())
    lo, hi = utc_literal(start), utc_literal(end)
    stop = F.coalesce(F.col("end_date"), hi)
    live = jobs.where(stop > F.col("start_date")).select(
        F.greatest(F.date_trunc("hour", F.col("start_date")), lo).alias("first"),
        (F.date_trunc("hour", stop - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")).alias("after"),
    ).where(F.col("first") < F.least(F.col("after"), hi))
    deltas = live.select(F.col("first").alias("hour"), F.lit(1).alias("d")).unionByName(
        live.where(F.col("after") < hi).select(F.col("after").alias("hour"), F.lit(-1).alias("d"))
    ).groupBy("hour").agg(F.sum("d").alias("d"))
    spark = jobs.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(lo, hi - F.expr("INTERVAL 1 HOUR"),
                                                       F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.join(deltas, "hour", "left").select(
        "hour", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("bigint").alias("running")
    )


def state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How jobs move between states, counted from distinct updates."""
    u = distinct_table_changes(spark, tables_dir, JOB_TABLE).where(F.col("op") == "u")
    frm, to = F.col("before")["state"], F.col("after")["state"]
    return u.where(~frm.eqNullSafe(to)).groupBy(frm.alias("from_state"), to.alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def before_images(spark: SparkSession, tables_dir: str, topic: str = JOB_TOPIC) -> DataFrame:
    """The old row image of every job-topic record, typed like the landed table."""
    recs = decoded(spark, tables_dir).where(F.col("topic") == topic)
    return recs.select("op", *typed_job_columns("before"))


def late_landed_rows(spark: SparkSession, tables_dir: str, topic: str = JOB_TOPIC,
                     min_hours: float = 24.0) -> DataFrame:
    """Job rows landing in an hour partition long before their capture time."""
    recs = decoded(spark, tables_dir).where(F.col("topic") == topic)
    rows = recs.select(
        "topic", "partition", "offset",
        int_value(F.col("after")["id"]).alias("id"),
        iso_timestamp(F.col("after")["start_date"]).alias("start_date"),
        millis_to_timestamp("ts_ms").alias("captured_at"),
    ).where(F.col("start_date").isNotNull())
    hours = (F.unix_micros("captured_at") - F.unix_micros("start_date")) / F.lit(3_600_000_000.0)
    return rows.select("*", hours.alias("lateness_h")).where(F.col("lateness_h") > min_hours)


def parse_timestamps(spark: SparkSession, tables_dir: str, topic: str = JOB_TOPIC) -> DataFrame:
    """Each job time value read under every declared encoding, never guessed."""
    recs = decoded(spark, tables_dir).where((F.col("topic") == topic) & F.col("after").isNotNull())
    names = [n for n, t in JOB_COLUMNS if t == "timestamp"]
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col("after")[n].alias("raw")) for n in names])
    exploded = recs.select("topic", "partition", "offset", F.inline(pairs))
    return exploded.select(
        "topic", "partition", "offset", "column_name", "raw",
        iso_timestamp("raw").alias("as_iso"),
        epoch_millis_timestamp("raw").alias("as_epoch_millis"),
        epoch_micros_timestamp("raw").alias("as_epoch_micros"),
    )


def predict_job_failure(spark: SparkSession, tables_dir: str,
                        split: datetime = datetime(2024, 5, 1)) -> DataFrame:
    """Score jobs starting after ``split`` for failure, learning from earlier ones.

    Features are only facts known at start: the DAG family (the leading
    word of ``dag_id``; raw ids are too many and too rare to learn from),
    job type, host, executor class, and the UTC hour and weekday of the
    start.  A logistic regression over one-hot features is fitted with
    Spark ML, which trains with distributed gradient aggregation.  Fitting
    reads the jobs several times, so they are written once, without their log.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    jobs = current_jobs(spark, tables_dir).where(
        F.col("state").isin("success", "failed") & F.col("start_date").isNotNull()
    ).select(
        "id", "start_date",
        F.coalesce(F.nullif(F.regexp_extract("dag_id", "^([\\p{L}\\p{N}]\\p{L}*)", 1), F.lit("")), "dag_id", F.lit("<none>")).alias("dag"),
        F.coalesce(F.col("job_type"), F.lit("<none>")).alias("jtype"),
        F.coalesce(F.col("hostname"), F.lit("<none>")).alias("host"),
        F.coalesce(F.col("executor_class"), F.lit("<none>")).alias("executor"),
        F.hour("start_date").cast("string").alias("hr"),
        F.dayofweek("start_date").cast("string").alias("wd"),
        (F.col("state") == "failed").alias("label"),
    )
    cats = ["dag", "jtype", "host", "executor", "hr", "wd"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="y", regParam=0.05,
                                     elasticNetParam=0.0, maxIter=50))
    data = materialize(jobs.select("*", F.col("label").cast("double").alias("y")), "finished-jobs")
    train = data.where(F.col("start_date") < utc_literal(split))
    test = data.where(F.col("start_date") >= utc_literal(split))
    model = Pipeline(stages=stages).fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(test)
    return scored.select(
        "id", vector_to_array("probability")[1].cast("double").alias("p_failed"), "label"
    )


#: Reference SQL (DuckDB): distinct job updates by before and after state.
STATE_TRANSITIONS_SQL = DECODED_RECORDS_SQL + """
SELECT envelope ->> '$.before.state' AS from_state, envelope ->> '$.after.state' AS to_state,
       count(*) AS transitions
FROM distinct_changes
WHERE table_name = 'ops.job' AND op = 'u'
  AND (envelope ->> '$.before.state') IS DISTINCT FROM (envelope ->> '$.after.state')
GROUP BY ALL
"""

#: Reference SQL (DuckDB): run time of each finished current job.
JOB_DURATIONS_SQL = CURRENT_STATE_SQL + f"""
SELECT TRY_CAST(image ->> '$.id' AS INTEGER) AS id, image ->> '$.dag_id' AS dag_id,
       image ->> '$.state' AS state, image ->> '$.hostname' AS hostname,
       (epoch_us({iso_sql("(image ->> '$.end_date')")}) - epoch_us({iso_sql("(image ->> '$.start_date')")}))
         / 1e6 AS duration_s
FROM current_rows
WHERE table_name = 'ops.job' AND (image ->> '$.state') IN ('success', 'failed', 'shutdown')
  AND {iso_sql("(image ->> '$.start_date')")} IS NOT NULL
  AND {iso_sql("(image ->> '$.end_date')")} IS NOT NULL
"""


def _job_image_sql(image: str) -> str:
    img = f"envelope -> '$.{image}'"
    return ", ".join([
        f"TRY_CAST({img} ->> '$.id' AS INTEGER) AS id",
        *[f"{img} ->> '$.{c}' AS {c}" for c in ("dag_id", "state", "job_type")],
        *[f"{iso_sql(f'({img} ->> {chr(39)}$.{c}{chr(39)})')} AS {c}"
          for c in ("start_date", "end_date", "latest_heartbeat")],
        *[f"{img} ->> '$.{c}' AS {c}" for c in ("executor_class", "hostname", "unixname")],
    ])


#: Reference SQL (DuckDB): the old row image of every job-topic record.
BEFORE_IMAGES_SQL = DECODED_RECORDS_SQL + f"""
SELECT op, {_job_image_sql("before")} FROM records WHERE topic = 'mysqlsrv.ops.job'
"""

#: Reference SQL (DuckDB): job rows landing more than a day before capture.
LATE_LANDED_ROWS_SQL = DECODED_RECORDS_SQL + f"""
SELECT topic, "partition", "offset", id, start_date, captured_at,
       (epoch_us(captured_at) - epoch_us(start_date)) / 3.6e9 AS lateness_h
FROM (SELECT topic, "partition", "offset", TRY_CAST(envelope ->> '$.after.id' AS INTEGER) AS id,
             {iso_sql("(envelope ->> '$.after.start_date')")} AS start_date,
             make_timestamp(ts_ms * 1000) AS captured_at
      FROM records WHERE topic = 'mysqlsrv.ops.job')
WHERE start_date IS NOT NULL AND (epoch_us(captured_at) - epoch_us(start_date)) / 3.6e9 > 24
"""

#: Reference SQL (DuckDB): each job time value under the three readings.
PARSE_TIMESTAMPS_SQL = DECODED_RECORDS_SQL + f"""
SELECT topic, "partition", "offset", column_name, raw, {iso_sql("raw")} AS as_iso,
       CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN make_timestamp(TRY_CAST(raw AS BIGINT) * 1000) END
         AS as_epoch_millis,
       CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN make_timestamp(TRY_CAST(raw AS BIGINT)) END
         AS as_epoch_micros
FROM (SELECT topic, "partition", "offset", c.column_name,
             envelope -> '$.after' ->> c.column_name AS raw
      FROM changes, (VALUES ('start_date'), ('end_date'), ('latest_heartbeat')) c(column_name)
      WHERE topic = 'mysqlsrv.ops.job' AND json_type(envelope, '$.after') = 'OBJECT')
"""

#: Reference SQL (DuckDB): running jobs with a stale heartbeat on 2024-05-31.
ZOMBIE_JOBS_SQL = DECODED_RECORDS_SQL + f"""
, _asof AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key
                               ORDER BY binlog_file DESC, binlog_pos DESC, binlog_row DESC) AS _rn
  FROM distinct_changes WHERE table_name = 'ops.job' AND commit_ts <= TIMESTAMP '2024-05-31 00:00:00'
), _jobs AS (
  SELECT TRY_CAST(envelope ->> '$.after.id' AS INTEGER) AS id, envelope ->> '$.after.job_type' AS job_type,
         envelope ->> '$.after.hostname' AS hostname, envelope ->> '$.after.state' AS state,
         {iso_sql("(envelope ->> '$.after.latest_heartbeat')")} AS latest_heartbeat
  FROM _asof WHERE _rn = 1 AND op <> 'd'
)
SELECT id, job_type, hostname, latest_heartbeat,
       (epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(latest_heartbeat)) / 1e6 AS silent_s
FROM _jobs
WHERE state = 'running' AND (latest_heartbeat IS NULL
  OR (epoch_us(TIMESTAMP '2024-05-31 00:00:00') - epoch_us(latest_heartbeat)) / 1e6 > 300)
"""

#: Reference SQL (DuckDB): jobs running in each UTC hour of the period.
JOBS_RUNNING_PER_HOUR_SQL = CURRENT_STATE_SQL + f"""
, _jobs AS (
  SELECT {iso_sql("(image ->> '$.start_date')")} AS s,
         coalesce({iso_sql("(image ->> '$.end_date')")}, TIMESTAMP '2024-06-01 00:00:00') AS e
  FROM current_rows WHERE table_name = 'ops.job'
), _hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-05-31 23:00:00',
                                INTERVAL 1 HOUR)) AS hour
)
SELECT hour, count(_jobs.s) AS running
FROM _hours LEFT JOIN _jobs ON _jobs.s IS NOT NULL AND _jobs.e > _jobs.s
  AND _jobs.s < hour + INTERVAL 1 HOUR AND _jobs.e > hour
GROUP BY hour
"""

_HEARTBEAT = "(envelope ->> '$.after.latest_heartbeat')"

#: Reference SQL (DuckDB): half-hours and longer without a scheduler's heartbeat.
SCHEDULER_OUTAGES_SQL = DECODED_RECORDS_SQL + f"""
, _beats AS (
  SELECT DISTINCT coalesce({iso_sql(_HEARTBEAT)}, make_timestamp(TRY_CAST({_HEARTBEAT} AS BIGINT) * 1000)) AS beat
  FROM changes WHERE table_name = 'ops.job' AND envelope ->> '$.after.job_type' = 'SchedulerJob'
)
SELECT * FROM (
  SELECT lag(beat) OVER (ORDER BY beat) AS outage_start, beat AS outage_end,
         (epoch_us(beat) - epoch_us(lag(beat) OVER (ORDER BY beat))) / 1e6 AS silent_s
  FROM _beats WHERE beat IS NOT NULL)
WHERE silent_s > 1800
"""
