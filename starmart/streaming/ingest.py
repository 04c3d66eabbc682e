"""Streaming ingest of landed order lines.

Landed lines arrive as Parquet files in a landing folder (the 14 columns of
``order_lines``); the file source reads them in modification-time order,
one arrival after another.  Every job keeps its progress in a checkpoint
folder, so a stopped query resumes where it left off without losing or
repeating rows:

* ``start_fact_stream``        - one sale per order, first line first; quarantine.
* ``start_product_totals``     - running revenue and lines per product id.
* ``start_daily_region_sales`` - per-day region revenue behind a 7-day watermark.
* ``start_line_dedupe``        - drops copies re-delivered within 30 days.
* ``start_new_customers``      - each customer id once, flagged if already stored.
* ``start_landing_monitor``    - hourly counts of files, lines and problems.

All but the landing monitor work in ``foreachBatch``: a micro-batch is an ordinary
DataFrame there, reduced to one row per key before it meets what earlier ones have written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.parsing import parse_revenue
from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.first import first_by
from starmart.plans.builders import DEFAULT_SEED, batch_store_id, fact_columns, first_lines_per_order
from starmart.plans.landing import validate_lines
from starmart.plans.loads import not_stored
from starmart.session import stage
from starmart.sources.files import delete_own, folder_names, path_exists
from starmart.sources.landed import TEXT_COLUMNS, eligible_file, scan_landed_lines

ARRIVAL_ORDER = ["loaded_at", "source_file", "source_line"]
LINE_COLUMNS = schemas.column_names(schemas.LANDED_LINES)
DEDUPE_WINDOW_DAYS = 30
LATE_AFTER_DAYS = 7


def landed_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of landed lines from Parquet files in ``landing``, read in landing order."""
    reader = spark.readStream.schema(schemas.struct_type(schemas.LANDED_LINES))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing).select(*LINE_COLUMNS)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _new_keys(firsts: DataFrame, key: str, path: str, path_key: str, batch_id: int) -> DataFrame:
    """``firsts`` whose ``key`` no earlier micro-batch has written to ``path``; only the new keys are looked up."""
    spark = firsts.sparkSession
    if not path_exists(spark, path):
        return firsts
    schema = schemas.struct_type(f"{path_key} string, batch_id bigint")
    written = spark.read.schema(schema).parquet(path).where(F.col("batch_id") < F.lit(batch_id))
    return not_stored(firsts, key, written, path_key)


# One sale per order ---------------------------------------------------------

def fact_batch(fact_path: str, quarantine_path: str, store_id: int):
    """The ``foreachBatch`` step of ``start_fact_stream``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        checked = validate_lines(scan_landed_lines(batch)).persist()
        firsts = first_lines_per_order(checked.where("reason is null"), ARRIVAL_ORDER)
        new = _new_keys(fact_columns(firsts, store_id), "sale_id", fact_path, "sale_id", batch_id)
        schemas.conform(new, schemas.FACT_SALES).write.mode("overwrite").parquet(_batch_folder(fact_path, batch_id))
        schemas.conform(checked.where("reason is not null"), schemas.ORDER_LINES_REJECTED).write.mode("overwrite").parquet(
            _batch_folder(quarantine_path, batch_id))
        checked.unpersist()

    return step


def start_fact_stream(lines: DataFrame, fact_path: str, quarantine_path: str, checkpoint: str,
                      store_id: int | None = None, seed=DEFAULT_SEED,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Append one sale per order to ``fact_path`` and rejected lines to ``quarantine_path``.

    An order is loaded from its first valid line (landing time, file, line).  The orders
    loaded before are the only state: a micro-batch looks up its own ids among them.
    Every micro-batch writes its own folders, so a replay rewrites the same rows and a
    restart never loads an order twice.
    """
    store = batch_store_id(seed, "stream") if store_id is None else store_id
    return [_writer(lines, checkpoint, trigger).foreachBatch(fact_batch(fact_path, quarantine_path, store)).start()]


def streamed_rows(spark: SparkSession, path: str, schema: str = schemas.FACT_SALES) -> DataFrame:
    """What the micro-batches of a stream have written to ``path`` so far."""
    return _read_batches(spark, path, schema)


# Running totals per product -------------------------------------------------

class _Snapshots:
    """Keeps a result table as complete versions, one for each micro-batch.

    Readers take the newest complete one, see ``latest_result``.  Versions that this writer
    has made are deleted once two newer ones are in place.
    """

    def __init__(self, path: str):
        self.path, self.made = path, []

    def replace(self, df: DataFrame, batch_id: int) -> None:
        version = _batch_folder(self.path, batch_id)
        df.write.mode("overwrite").parquet(version)
        self.made.append(version)
        if len(self.made) > 2:
            delete_own(df.sparkSession, self.made.pop(0))


def latest_result(spark: SparkSession, path: str) -> DataFrame:
    """The result table at ``path`` after the last finished micro-batch."""
    return spark.read.parquet(_batch_folder(path, _latest_complete(spark, path, 1 << 62)))


COUNTED_LINES = "source_file string, source_line bigint, loaded_at timestamp_ntz, product_id string, revenue decimal(28,4)"
PRODUCT_TOTALS = "product_id string, revenue decimal(28,4), lines bigint"


def product_totals_batch(path: str):
    """The ``foreachBatch`` step of ``start_product_totals``."""
    snapshots, counted = _Snapshots(path), f"{path}/lines"
    sums = [F.sum("revenue").cast("decimal(28,4)").alias("revenue"), F.sum("lines").cast("bigint").alias("lines")]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = validate_lines(scan_landed_lines(batch)).where("reason is null").withColumn("revenue", parse_revenue("sales"))
        # Of copies that landed together the first one read counts.
        new = first_by(valid.withColumn("_read", F.monotonically_increasing_id()), ["source_file", "source_line"],
                       ["loaded_at", "_read"], ["loaded_at", "product_id", "revenue"])
        if path_exists(spark, counted):
            # Only lines of files that come again can have been counted.
            files = broadcast_if_small(stage(batch.select("source_file").distinct(), "landed-files"))
            before = (spark.read.schema(schemas.struct_type(COUNTED_LINES + ", batch_id bigint")).parquet(counted)
                      .where(F.col("batch_id") < F.lit(batch_id)).select("source_file", "source_line"))
            new = new.join(before.join(files, "source_file", "left_semi"), ["source_file", "source_line"], "left_anti")
        schemas.conform(new, COUNTED_LINES).write.mode("overwrite").parquet(_batch_folder(counted, batch_id))
        arrived = (spark.read.schema(schemas.struct_type(COUNTED_LINES)).parquet(_batch_folder(counted, batch_id))
                   .groupBy("product_id", "loaded_at").agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
                                                           F.count(F.lit(1)).alias("lines")))
        previous = _latest_complete(spark, path, batch_id)
        totals = spark.createDataFrame([], schemas.struct_type(PRODUCT_TOTALS)) if previous is None else \
            spark.read.schema(schemas.struct_type(PRODUCT_TOTALS)).parquet(_batch_folder(path, previous))
        changes = totals.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")).unionByName(arrived)
        so_far = Window.partitionBy("product_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
        (changes.select("product_id", "loaded_at", *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in
                                                     (("revenue", "decimal(28,4)"), ("lines", "bigint"))])
         .where("loaded_at is not null").write.mode("overwrite").parquet(_batch_folder(f"{path}/updates", batch_id)))
        snapshots.replace(changes.groupBy("product_id").agg(*sums), batch_id)

    return step


def start_product_totals(lines: DataFrame, result_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(product_id, revenue, lines)`` over valid lines, each file line counted once.

    A line is identified by ``(source_file, source_line)``; of re-delivered copies the
    first to land counts.  The lines counted before are the only state besides the totals.
    Every micro-batch gives a new version of the result, see ``latest_result``; what each
    arrival in it has changed is kept too, see ``product_total_updates``.
    """
    return _writer(lines, checkpoint, trigger).foreachBatch(product_totals_batch(result_path)).start()


def product_total_updates(spark: SparkSession, path: str) -> DataFrame:
    """The totals of each product after every arrival that has changed them."""
    return _read_batches(spark, f"{path}/updates", PRODUCT_TOTALS + ", loaded_at timestamp_ntz")


# Daily region revenue behind a watermark ------------------------------------

def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows written for all micro-batches so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.struct_type(schema))
    return spark.read.parquet(path).select(*schemas.column_names(schema))


REGION_SCHEMA = "order_day date, region string, revenue decimal(28,4), lines bigint"
PROGRESS_SCHEMA = "loaded_at timestamp_ntz, max_day date"


def _latest_batch_before(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """Id of the latest micro-batch below ``batch_id`` whose progress was committed."""
    return _latest_complete(spark, f"{out}/_progress", batch_id)


def _latest_complete(spark: SparkSession, progress: str, batch_id: int) -> int | None:
    """The highest number below ``batch_id`` of a folder in ``progress`` that was written completely."""
    # Usually the batch just before: checked directly, so a long-running stream
    # does not list every earlier batch's folder at each micro-batch.
    if batch_id > 0 and path_exists(spark, f"{_batch_folder(progress, batch_id - 1)}/_SUCCESS"):
        return batch_id - 1
    if not path_exists(spark, progress):
        return None
    started = [int(name.split("=", 1)[1]) for name in folder_names(spark, progress) if name.startswith("batch_id=")]
    return max((n for n in started if n < batch_id and path_exists(spark, f"{_batch_folder(progress, n)}/_SUCCESS")),
               default=None)


def _state_after(spark: SparkSession, out: str, batch_id: int | None, schema: str) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schemas.struct_type(schema))
    return spark.read.schema(schemas.struct_type(schema)).parquet(_batch_folder(f"{out}/_open_days", batch_id))


def daily_region_batch(out: str, late_after_days: int = LATE_AFTER_DAYS):
    """The ``foreachBatch`` step of ``start_daily_region_sales``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = (validate_lines(scan_landed_lines(batch)).where(F.col("reason").isNull())
                 .select(*LINE_COLUMNS, "order_day", parse_revenue("sales").alias("sales_value")))
        previous = _latest_batch_before(spark, out, batch_id)
        # Latest order day per arrival: this micro-batch's arrivals, the newest one so far, which may
        # go on in this micro-batch, and all before that one as a single row without landing time.
        so_far = spark.createDataFrame([], PROGRESS_SCHEMA) if previous is None else \
            spark.read.schema(PROGRESS_SCHEMA).parquet(_batch_folder(f"{out}/_progress", previous))
        arrivals = (valid.select("loaded_at", F.col("order_day").alias("max_day")).unionByName(so_far)
                    .groupBy("loaded_at").agg(F.max("max_day").alias("max_day")))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = arrivals.select("loaded_at", "max_day", F.max("max_day").over(earlier).alias("_before"),
                                F.date_sub(F.max("max_day").over(earlier), late_after_days).alias("_watermark")).persist()
        tagged = valid.join(broadcast_if_small(marks.select("loaded_at", "_watermark")), "loaded_at").withColumn(
            "_late", F.coalesce(F.col("order_day") < F.col("_watermark"), F.lit(False))).persist()
        tagged.where("_late").select(*LINE_COLUMNS, "order_day") \
            .write.mode("overwrite").parquet(_batch_folder(f"{out}/late_lines", batch_id))
        counted = (tagged.where(~F.col("_late")).groupBy("order_day", "region")
                   .agg(F.sum("sales_value").alias("revenue"), F.count(F.lit(1)).alias("lines")))
        newest = marks.orderBy(F.desc("loaded_at")).first()
        before = newest["_before"] if newest else None
        # Open days so far plus this batch's counts; days before the newest arrival's
        # watermark can receive no more lines, so they are emitted once and leave the state.
        merged = (_state_after(spark, out, previous, REGION_SCHEMA).unionByName(counted)
                  .groupBy("order_day", "region")
                  .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
                       F.sum("lines").cast("bigint").alias("lines"))).persist()
        closing = (F.col("order_day") < F.date_sub(F.lit(before), late_after_days)) if before is not None \
            else F.lit(False)
        merged.where(closing).write.mode("overwrite").parquet(_batch_folder(f"{out}/closed_days", batch_id))
        merged.where(~closing).write.mode("overwrite").parquet(_batch_folder(f"{out}/_open_days", batch_id))
        merged.unpersist()
        tagged.unpersist()
        marks.unpersist()
        # Written last: a replayed batch finds the progress of the batch before it.
        progress = [(None, before), (newest["loaded_at"], newest["max_day"])] if newest else []
        spark.createDataFrame(progress, PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(_batch_folder(f"{out}/_progress", batch_id))

    return step


def start_daily_region_sales(lines: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Revenue and lines per (order day, region) of valid lines, dropping late lines.

    An arrival's watermark is the latest order day of all earlier arrivals
    minus 7 days; its lines dated before the watermark are late and go to
    ``late_lines``.  Lines of equal ``loaded_at`` are one arrival, also when
    they come in several micro-batches.  Spark's own watermark advances per micro-batch and drops
    late rows without a trace, so the watermark is kept explicitly.  The
    state is the table of still-open days only (days at or after the
    watermark), so each micro-batch touches its own lines and the few open
    days, never the history; closed days are emitted once to
    ``closed_days``.  Every output is written under the batch id, so a
    replayed micro-batch rewrites the same folders.
    """
    return _writer(lines, checkpoint, trigger).foreachBatch(daily_region_batch(out)).start()


def daily_region_sales(spark: SparkSession, out: str) -> DataFrame:
    """Current totals of ``start_daily_region_sales``: closed days and still-open ones."""
    closed = _read_batches(spark, f"{out}/closed_days", REGION_SCHEMA)
    last = _latest_batch_before(spark, out, 1 << 62)
    return closed.unionByName(_state_after(spark, out, last, REGION_SCHEMA))


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, f"{out}/late_lines", schemas.LANDED_LINES + ", order_day date")


# Re-delivered copies --------------------------------------------------------

def line_dedupe_batch(out: str, window_days: int = DEDUPE_WINDOW_DAYS):
    """The ``foreachBatch`` step of ``start_line_dedupe``."""
    position = "struct<loaded_at:timestamp_ntz,source_file:string,source_line:bigint>"
    keep = F.expr(f"""aggregate(
        array_sort(positions),
        named_struct('last', last, 'kept', cast(array() AS array<{position}>)),
        (seen, p) -> if(seen.last IS NULL OR p.loaded_at > seen.last + INTERVAL '{int(window_days)}' DAY,
                        named_struct('last', p.loaded_at, 'kept', concat(seen.kept, array(p))), seen),
        seen -> seen.kept)""")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Of copies that landed together only the first can be kept, so a line repeated very often
        # leaves one row per landing time.
        firsts = first_by(scan_landed_lines(batch), [*TEXT_COLUMNS, "loaded_at"], ["source_file", "source_line"],
                          ["source_file", "source_line"]).persist()
        since = firsts.agg(F.min("loaded_at") - F.expr(f"INTERVAL '{int(window_days)}' DAY")).first()[0]
        # Equal lines have equal hashes.  Others that share one are told apart by the grouping below.
        line_hash = F.xxhash64(*TEXT_COLUMNS).alias("_hash")
        hashes = broadcast_if_small(firsts.select(line_hash))
        known = (_emitted_since(spark, out, batch_id, since).select("*", line_hash).join(hashes, "_hash", "left_semi")
                 .select(*TEXT_COLUMNS, F.col("loaded_at").alias("last")))
        rows = firsts.select(*TEXT_COLUMNS, F.struct("loaded_at", "source_file", "source_line").alias("position"))
        kept = (rows.unionByName(known, allowMissingColumns=True).groupBy(*TEXT_COLUMNS)
                .agg(F.max("last").alias("last"), F.collect_list("position").alias("positions"))
                .select(*TEXT_COLUMNS, F.explode(keep).alias("p"))
                .select(*TEXT_COLUMNS, "p.source_file", "p.source_line", "p.loaded_at", F.to_date("p.loaded_at").alias("landed_day")))
        kept.write.mode("overwrite").parquet(_batch_folder(out, batch_id))
        firsts.unpersist()

    return step


def _emitted_lines(spark: SparkSession, out: str) -> DataFrame:
    schema = schemas.struct_type(schemas.LANDED_LINES + ", landed_day date, batch_id bigint")
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def _emitted_since(spark: SparkSession, out: str, batch_id: int, since: datetime | None) -> DataFrame:
    """The lines that micro-batches before ``batch_id`` have emitted and that landed at ``since`` or later.

    Parquet files are skipped by their days, but not by timestamps without time zone, so lines are
    stored with their landing day.  Files written without that column are read whole.
    """
    start = F.lit(since).cast("timestamp_ntz")
    return (_emitted_lines(spark, out).where(F.col("batch_id") < F.lit(batch_id))
            .where(F.col("landed_day").isNull() | (F.col("landed_day") >= F.to_date(start)))
            .where(F.col("loaded_at") >= start))


def deduped_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines emitted so far by ``start_line_dedupe``."""
    return _emitted_lines(spark, out).select(*LINE_COLUMNS)


def start_line_dedupe(lines: DataFrame, out: str, checkpoint: str, window_days: int = DEDUPE_WINDOW_DAYS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Emit landed lines unless an equal line was emitted at most ``window_days`` earlier.

    Lines are equal when all eleven business columns agree (nulls equal).
    The lines emitted before are the only state: a micro-batch compares its
    lines with those that landed at most ``window_days`` before its earliest
    one.  A line without a copy is thus always emitted, however late its file
    shows up.  A line that landed before an emitted copy counts as its copy.
    Every micro-batch writes its own folder, so a replay rewrites the same rows.
    """
    return _writer(lines, checkpoint, trigger).foreachBatch(line_dedupe_batch(out, window_days)).start()


# First sighting of each customer --------------------------------------------

CUSTOMER_SIGHTINGS = "customer_id string, first_seen timestamp_ntz, customer_name string, known boolean"


def new_customers_batch(stored_customers: DataFrame, out: str):
    """The ``foreachBatch`` step of ``start_new_customers``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        valid = validate_lines(scan_landed_lines(batch)).where("reason is null")
        firsts = first_by(valid, ["customer_id"], ARRIVAL_ORDER, ["customer_name", "loaded_at"])
        new = stage(_new_keys(firsts, "customer_id", out, "customer_id", batch_id), "new-customers")
        unknown = not_stored(new, "customer_id", stored_customers, "customer_id").select("customer_id", F.lit(False).alias("known"))
        flagged = new.join(unknown, "customer_id", "left").select(
            "customer_id", F.col("loaded_at").alias("first_seen"), "customer_name", F.coalesce("known", F.lit(True)).alias("known"))
        flagged.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return step


def start_new_customers(lines: DataFrame, stored_customers: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Emit each customer id once, at its first valid line, flagged when already stored.

    The ids emitted before are the only state, as for ``start_fact_stream``.
    """
    return _writer(lines, checkpoint, trigger).foreachBatch(new_customers_batch(stored_customers, out)).start()


# Landing monitor ------------------------------------------------------------

def landing_flags(lines: DataFrame) -> DataFrame:
    """Per landed row: its hour and whether it is ignored, rejected or late."""
    eligible = eligible_file(F.col("source_file"))
    checked = validate_lines(scan_landed_lines(lines, only_eligible=False))
    is_late = F.col("order_day") < F.date_sub(F.to_date("loaded_at"), LATE_AFTER_DAYS)
    return checked.select(
        F.date_trunc("hour", F.col("loaded_at")).cast("timestamp_ntz").alias("hour"), "source_file",
        (~eligible).cast("int").alias("_ignored"),
        (eligible & F.col("reason").isNotNull()).cast("int").alias("_rejected"),
        (eligible & F.col("reason").isNull() & F.coalesce(is_late, F.lit(False))).cast("int").alias("_late"))


def _monitor_writer(path: str):
    snapshots = _Snapshots(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        per_hour = batch.groupBy("hour").agg(
            F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
            F.sum("ignored").cast("bigint").alias("ignored"), F.sum("rejected").cast("bigint").alias("rejected"),
            F.sum("late").cast("bigint").alias("late"))
        snapshots.replace(per_hour, batch_id)
    return write


def start_landing_monitor(lines: DataFrame, result_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Hourly files, lines, ignored, rejected and late rows of everything that lands.

    The streaming state is one row per (hour, file); after each micro-batch
    the hour table is recomputed from it as a new version, see ``latest_result``.
    """
    per_file = landing_flags(lines).groupBy("hour", "source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_ignored").alias("ignored"),
        F.sum("_rejected").alias("rejected"), F.sum("_late").alias("late"))
    return (_writer(per_file, checkpoint, trigger).outputMode("complete")
            .foreachBatch(_monitor_writer(result_path)).start())
