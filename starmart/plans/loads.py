"""Loading, seeding and repairing warehouse tables.

Loads append only.  Every job checks what it can before its first write,
writes dimensions before facts, and reports one status row per table.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from starmart import schemas
from starmart.functions.dates import calendar_columns, date_key, day_from_key
from starmart.operators.broadcast import broadcast_if_small
from starmart.plans import builders, generators, reports
from starmart.plans.landing import validate_lines, valid_lines
from starmart.session import checkpoint_root, scratch_path, stage
from starmart.sources.landed import scan_landed_lines
from starmart.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name string, status string, rows_loaded bigint"
QUARANTINE_TABLE = "order_lines_rejected"
LEDGER_TABLE = "load_ledger"


def _append_plain(wh: Warehouse, table: str, df: DataFrame) -> None:
    df.write.mode("append").parquet(wh.path(table))


def _spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when it arrives in fewer splits than cores.

    Validation is the costly row work of a load and its result is reused by
    five builders; a batch stored as a single file would otherwise be parsed
    by one task.  A large batch arrives in many splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def write_counted(wh: Warehouse, load: str, table: str, df: DataFrame) -> tuple[str, str, int]:
    """Write a part of ``load``, counting its rows meanwhile; ``failed`` on error."""
    obs = Observation(f"rows_{table}")
    try:
        wh.write_part(load, table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        rows = int(obs.get["rows"])
        log.info("wrote %d rows for %s", rows, table)
        return table, "loaded", rows
    except Exception as exc:
        log.error("loading %s failed: %s", table, exc)
        return table, "failed", 0


def not_stored(rows: DataFrame, key: str, stored: DataFrame, stored_key: str) -> DataFrame:
    """``rows`` whose ``key`` isn't among the keys of ``stored``.

    The new keys are looked up where the stored rows lie.  As long as they are few, the
    stored table is read once, one column of it, and never shuffled.
    """
    keys = stage(rows.select(F.col(key).alias(stored_key)).distinct(), "new-keys")
    known = stored.select(stored_key).join(broadcast_if_small(keys), stored_key, "left_semi").distinct()
    return rows.join(known.withColumnRenamed(stored_key, key), key, "left_anti")


def csv_to_warehouse(spark: SparkSession, lines: DataFrame, target: Warehouse, n_stores: int = 10,
                     store_id: int | None = None, seed=builders.DEFAULT_SEED) -> DataFrame:
    """Load one batch of landed lines into the five tables of ``target``.

    Raises before any write when no line comes from a loadable file.
    Rejected lines go to the ``order_lines_rejected`` quarantine table.
    Customer, product and sales rows carry one row per key of the batch.

    Lines are validated once and kept in memory for the five builders.
    Every table but the stores is empty exactly when no line is valid, so
    one emptiness check decides which tables are skipped, and each written
    table is counted while it is written.
    """
    scanned = scan_landed_lines(lines, require_rows=True)
    kept = ["order_id", "customer_id", "customer_name", "product_id", "product_name", "category",
            "sub_category", "order_date", "source_file", "source_line", "loaded_at", "order_day",
            "quantity_value", "sales_value", "reason"]
    scanned = _spread_if_narrow(scanned)
    validated = validate_lines(scanned).select(*kept).persist(StorageLevel.MEMORY_AND_DISK)
    valid = validated.where(F.col("reason").isNull()).drop("reason")
    has_valid = not valid.isEmpty()
    if store_id is None:
        store_id = builders.batch_store_id(seed, n_stores=max(1, n_stores))
    tables = [
        ("dim_customer", builders.build_dim_customer(valid, seed), has_valid),
        ("dim_product", builders.build_dim_product(valid, seed), has_valid),
        ("dim_store", builders.build_dim_store(spark, n_stores, seed), n_stores > 0),
        ("dim_time", builders.build_dim_time(valid), has_valid),
        ("fact_sales", builders.build_fact_sales(valid, store_id, seed), has_valid),
    ]
    # The writes are independent Spark jobs over the cached lines: submitted together they
    # share the executors instead of queueing.  The tables then grow one after the other.
    load = uuid.uuid4().hex

    def write(table):
        name, df, non_empty = table
        return write_counted(target, f"{load}-{name}", name, df) if non_empty else (name, "skipped", 0)

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        statuses = list(pool.map(write, tables))
    for name, status, _ in statuses:
        if status == "loaded":
            target.publish(f"{load}-{name}", [name])
    rejected = (validated.where(F.col("reason").isNotNull())
                .select("source_file", "source_line", "loaded_at", "order_id", "order_date", "reason"))
    if not rejected.isEmpty():
        _append_plain(target, QUARANTINE_TABLE, rejected)
    validated.unpersist()
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def new_dimension_rows(valid: DataFrame, stored: DataFrame, kind: str, seed=builders.DEFAULT_SEED) -> DataFrame:
    """Rows of ids first seen in ``valid`` lines that ``stored`` does not hold (exact ids)."""
    if kind == "customer":
        built, key = builders.build_dim_customer(valid, seed), "customer_id"
    elif kind == "product":
        built, key = builders.build_dim_product(valid, seed), "product_id"
    else:
        raise ValueError(f"unknown dimension {kind!r}")
    return not_stored(built, key, stored, key)


def new_rejects(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines of a load that can't be loaded and aren't in the quarantine yet."""
    return (validated.where("reason is not null")
            .join(stored.select("source_file", "source_line"), ["source_file", "source_line"], "left_anti"))


def upsert_dimension(spark: SparkSession, lines: DataFrame, wh: Warehouse, kind: str,
                     seed=builders.DEFAULT_SEED) -> DataFrame:
    """Append ids first seen in landed lines to the stored dimension; return what was appended.

    Stored rows never change; a rerun appends nothing because the new ids
    are then stored.  The appended rows are checkpointed before the append
    so the returned frame does not recompute against the grown table.
    """
    checkpoint_root(spark)
    table = f"dim_{kind}"
    new_rows = new_dimension_rows(valid_lines(scan_landed_lines(lines)), wh.read_or_empty(table), kind, seed)
    new_rows = new_rows.checkpoint(eager=True)
    if not new_rows.isEmpty():
        wh.append(table, new_rows)
    return new_rows


def _pending_files(lines: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The scanned lines, and ``(source_file, loaded_at)`` of files not in the ledger."""
    scanned = scan_landed_lines(lines)
    files = scanned.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    return scanned, files.join(wh.read_or_empty(LEDGER_TABLE).select("source_file"), "source_file", "left_anti")


def incremental_load(spark: SparkSession, lines: DataFrame, wh: Warehouse, run_id: str,
                     max_files: int | None = None, store_id: int | None = None,
                     seed=builders.DEFAULT_SEED) -> DataFrame:
    """Load the landed files not yet in the load ledger; return the appended sales.

    Files are taken in order of ``loaded_at`` then name, at most
    ``max_files`` per run.  Each order becomes one sale from its first line
    (landing time, file, line); orders whose id is already a stored sale are
    skipped.  New customers and products, the sales, the rejected lines and the
    ledger rows of the files become visible at once, so a run that was stopped
    has changed nothing and is simply redone.

    The ledger alone decides what is new, so a file that shows up late, with an
    earlier ``loaded_at`` than others already loaded, is loaded too.
    """
    scanned, pending = _pending_files(lines, wh)
    if max_files is not None:
        chosen = pending.orderBy("loaded_at", "source_file").limit(int(max_files)).collect()
        pending = spark.createDataFrame([tuple(r) for r in chosen], "source_file string, loaded_at timestamp_ntz")
    pending = stage(pending, "pending-files")
    batch = stage(validate_lines(scanned.join(broadcast_if_small(pending.select("source_file")), "source_file", "left_semi")),
                  "validated-lines")
    valid = batch.where("reason is null").drop("reason")
    store = builders.batch_store_id(seed, run_id) if store_id is None else store_id
    firsts = builders.first_lines_per_order(valid, ["loaded_at", "source_file", "source_line"])
    new_sales = not_stored(builders.fact_columns(firsts, store), "sale_id", wh.read_or_empty("fact_sales"), "sale_id")
    load = f"{run_id}-{uuid.uuid4().hex}"
    rows = {"dim_customer": new_dimension_rows(valid, wh.read_or_empty("dim_customer"), "customer", seed),
            "dim_product": new_dimension_rows(valid, wh.read_or_empty("dim_product"), "product", seed),
            "fact_sales": new_sales, QUARANTINE_TABLE: new_rejects(batch, wh.read_or_empty(QUARANTINE_TABLE)),
            LEDGER_TABLE: pending.withColumn("run_id", F.lit(run_id))}
    for table, df in rows.items():
        wh.write_part(load, table, df)
    wh.publish(load, list(rows))
    return wh.read_part(load, "fact_sales")


def load_all_pending(spark: SparkSession, lines: DataFrame, wh: Warehouse, max_files: int | None = None,
                     seed=builders.DEFAULT_SEED) -> int:
    """Run ``incremental_load`` until no landed file is left; returns the number of runs."""
    runs = 0
    while True:
        if _pending_files(lines, wh)[1].isEmpty():
            return runs
        incremental_load(spark, lines, wh, run_id=f"run-{runs:05d}", max_files=max_files, seed=seed)
        runs += 1


def seed_warehouse(spark: SparkSession, target: Warehouse, customers: int = 100, products: int = 50,
                   stores: int = 10, sales: int = 500, stock_rows: int = 100,
                   start=generators.CALENDAR_START, end=generators.CALENDAR_END, as_of=None,
                   seed=generators.DEFAULT_SEED) -> DataFrame:
    """Generate and append a complete stand-in warehouse; one row per written table.

    Every table is planned (and every range checked) before the first write;
    facts draw their keys from the generated dimensions, so all keys resolve.
    """
    customer = generators.generate_customers(spark, customers, seed=seed)
    product = generators.generate_products(spark, products, seed=seed)
    store = generators.generate_stores(spark, stores, seed=seed)
    time = generators.generate_calendar(spark, start, end)
    sale = generators.generate_sales(spark, customer, product, store, time, sales, seed=seed)
    stock = generators.generate_inventory(spark, product, store, stock_rows, as_of=as_of, seed=seed)
    def write(item):
        table, df = item
        obs = Observation(f"rows_{table}")
        target.append(table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return table, int(obs.get["rows"])

    dimensions = [("dim_customer", customer), ("dim_product", product), ("dim_store", store), ("dim_time", time)]
    facts = [("fact_sales", sale), ("fact_inventory", stock)]
    # Independent writes go out together; facts only after every dimension is written.
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        written = list(pool.map(write, dimensions))
        written += list(pool.map(write, facts))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def extend_inventory(spark: SparkSession, wh: Warehouse, new_stores: int = 10, readings: int = 100,
                     as_of=None, seed=generators.DEFAULT_SEED) -> DataFrame:
    """Append ``new_stores`` stores above the stored maximum id, then ``readings`` stock rows.

    The readings draw products and stores from the stored tables as they are
    after the store append; their ids continue above the stored maximum.
    Returns the appended readings.
    """
    checkpoint_root(spark)
    if wh.read_or_empty("dim_product").where(F.col("product_id").isNotNull()).isEmpty():
        raise ValueError("cannot draw products from an empty product dimension")
    top_store = wh.read_or_empty("dim_store").agg(F.max("store_id")).first()[0] or 0
    stores = generators.generate_stores(spark, new_stores, lo=top_store + 1, hi=top_store + max(1000, 2 * new_stores),
                                        seed=seed)
    if new_stores:
        wh.append("dim_store", stores)
    top_reading = wh.read_or_empty("fact_inventory").agg(F.max("inventory_id")).first()[0] or 0
    stock = generators.generate_inventory(
        spark, wh.read_or_empty("dim_product"), wh.read_or_empty("dim_store"), readings, lo=top_reading + 1,
        hi=top_reading + max(10_000, 2 * readings), as_of=as_of, min_stock=1, seed=seed)
    stock = stock.checkpoint(eager=True)
    wh.append("fact_inventory", stock)
    return stock


def empty_tables(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """One ``(table_name, is_empty)`` row per table; each check reads at most one row."""
    names = tables or ["dim_customer", "dim_product", "dim_store", "dim_time", "fact_sales", "fact_inventory"]
    return wh.spark.createDataFrame([(t, wh.read_or_empty(t).isEmpty()) for t in names],
                                    "table_name string, is_empty boolean")


def remove_duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """One copy of each exactly repeated sales row (nulls equal); other rows untouched."""
    return fact.distinct()


def dedupe_dim_time(time: DataFrame) -> DataFrame:
    """One calendar row per ``time_id``; stored copies of a day are identical."""
    return time.dropDuplicates(["time_id"])


def repair_table(wh: Warehouse, table: str, repair) -> DataFrame:
    """Replace ``table`` of ``wh`` by ``repair(stored rows)``, atomically; returns the new rows."""
    wh.replace(table, repair)
    return wh.read(table)


def repair_dimensions(wh: Warehouse, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Make every filled key of ``sales`` and ``inventory`` match exactly one row of its dimension.

    Of rows that share a key, one stays as it is.  A key without a row gets one
    with a placeholder name, or with the day's calendar columns; a ``time_id``
    that names no day gets none.  Returns one row per dimension with its rows
    before, removed, added and after.  A second run changes nothing.
    """
    counts = []
    for table in ("dim_customer", "dim_product", "dim_store", "dim_time"):
        stored = wh.read(table)
        key, name = stored.columns[:2]
        kept = stored.dropDuplicates([key])
        used = [facts.select(key).where(F.col(key).isNotNull()).distinct()
                for facts in (sales, inventory) if key in facts.columns]
        missing = reduce(DataFrame.union, used).distinct().join(stored.select(key), key, "left_anti")
        if table == "dim_time":
            day = day_from_key(F.col(key))
            added = missing.where(date_key(day) == F.col(key)).select(*calendar_columns(day))
        else:
            added = missing.withColumn(name, F.concat(F.lit("Unknown "), F.col(key).cast("string")))
        added = stage(added, f"added-{table}")
        before, new, unique = stored.count(), added.count(), kept.count()
        if new or unique < before:
            wh.replace(table, kept.unionByName(added, allowMissingColumns=True))
        counts.append((table, before, before - unique, new, unique + new))
    return wh.spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")


def write_fact_sales_by_year(fact: DataFrame, path: str, writers_per_year: int | None = None) -> DataFrame:
    """Write the sales fact in one folder per sale year; rows per year written.

    ``sale_year`` is ``time_id`` div 10000 (null folder for null keys) and
    lives only in the folder name.  Each year's rows are spread over
    ``writers_per_year`` writers by a hash of the whole row -- by default as
    many as the input has partitions, so a year holding most of the data is
    written by as many tasks as it was read with -- and sorted by day, so
    month filters can skip row groups.
    """
    cols = reports.all_fact_sales(fact).columns
    spread_over = writers_per_year or max(1, fact.rdd.getNumPartitions())
    with_year = fact.withColumn("sale_year", F.floor(F.col("time_id") / 10000).cast("int"))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread_over))
    (with_year.repartition("sale_year", spread).sortWithinPartitions("sale_year", "time_id")
     .write.partitionBy("sale_year").parquet(path))
    stored = fact.sparkSession.read.schema(with_year.schema).parquet(path)
    return stored.groupBy("sale_year").agg(F.count(F.lit(1)).alias("rows"))


def export_reports_json(wh: Warehouse, out_dir: str, year: int = 2021, n: int | None = 10) -> DataFrame:
    """Write the eight sales reports as JSON-lines folders with null fields kept."""
    fact, product, customer, store, time = (wh.read(t) for t in
                                            ("fact_sales", "dim_product", "dim_customer", "dim_store", "dim_time"))
    outputs = {
        "all_fact_sales": reports.all_fact_sales(fact),
        "sales_by_product": reports.sales_by_product(fact, product),
        "sales_by_customer": reports.sales_by_customer(fact, customer),
        "sales_by_year": reports.sales_by_year(fact, time),
        "sales_by_month": reports.sales_by_month(fact, time, year),
        "sales_by_product_store": reports.sales_by_product_store(fact, product, store),
        "top_products": reports.top_products(fact, product, n),
        "sales_by_category": reports.sales_by_category(fact, product),
    }
    written = []
    for name, df in outputs.items():
        obs = Observation(f"json_{name}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.option("ignoreNullFields", False).json(f"{out_dir.rstrip('/')}/{name}"))
        written.append((name, int(obs.get["rows"])))
    return wh.spark.createDataFrame(written, "report string, rows_written bigint")


# Entry points.  Jobs that write use a fresh folder under the shared checkpoint
# folder and read the given warehouse through it, never writing to it.

def _scratch(spark: SparkSession, root: str, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label), read_through=[root])


def run_csv_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    target = Warehouse(spark, scratch_path(spark, "warehouse"))
    return csv_to_warehouse(spark, Warehouse(spark, root).read("order_lines"), target)


def run_incremental_csv_load(spark: SparkSession, root: str, first_files: int = 8,
                             max_files: int | None = None) -> DataFrame:
    """A first run over the earliest ``first_files`` landed files, then one over all others,
    or runs of up to ``max_files`` files until the landing is loaded; the appended sales.

    Every run looks for its ids in the stored sales, so the number of runs mustn't grow
    with the landing."""
    wh = _scratch(spark, root, "incremental")
    lines = Warehouse(spark, root).read("order_lines")
    incremental_load(spark, lines, wh, run_id="run-first", max_files=first_files)
    load_all_pending(spark, lines, wh, max_files=max_files)
    return Warehouse(spark, wh.root).read_or_empty("fact_sales")


def _run_upsert(spark: SparkSession, root: str, kind: str) -> DataFrame:
    wh = _scratch(spark, root, f"upsert-{kind}")
    lines = Warehouse(spark, root).read("order_lines")
    upsert_dimension(spark, lines, wh, kind)
    upsert_dimension(spark, lines, wh, kind)
    return Warehouse(spark, wh.root).read_or_empty(f"dim_{kind}")


def run_upsert_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _run_upsert(spark, root, "customer")


def run_upsert_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _run_upsert(spark, root, "product")


def run_seed_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return seed_warehouse(spark, _scratch(spark, root, "seed"), as_of=generators.DEFAULT_AS_OF)


def run_extend_inventory(spark: SparkSession, root: str) -> DataFrame:
    return extend_inventory(spark, _scratch(spark, root, "extend"), as_of=generators.DEFAULT_AS_OF)


def run_remove_duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    target = Warehouse(spark, scratch_path(spark, "repair-fact"))
    target.append("fact_sales", Warehouse(spark, root).read("fact_sales"))
    return repair_table(target, "fact_sales", remove_duplicate_fact_rows)


def run_dedupe_dim_time(spark: SparkSession, root: str) -> DataFrame:
    target = Warehouse(spark, scratch_path(spark, "repair-time"))
    target.append("dim_time", Warehouse(spark, root).read("dim_time"))
    return repair_table(target, "dim_time", dedupe_dim_time)


def run_repair_dimensions(spark: SparkSession, root: str) -> DataFrame:
    stored, target = Warehouse(spark, root), Warehouse(spark, scratch_path(spark, "repair-dimensions"))
    for table in ("dim_customer", "dim_product", "dim_store", "dim_time"):
        target.append(table, stored.read(table))
    return repair_dimensions(target, stored.read("fact_sales"), stored.read("fact_inventory"))


def run_write_fact_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return write_fact_sales_by_year(Warehouse(spark, root).read("fact_sales"),
                                    scratch_path(spark, "fact-by-year"))


def run_export_reports_json(spark: SparkSession, root: str) -> DataFrame:
    return export_reports_json(Warehouse(spark, root), scratch_path(spark, "reports-json"))


def jdbc_round_trip(spark: SparkSession, customers: DataFrame, url: str, table: str,
                    properties: dict | None = None, partitions: int = 4,
                    key_expr: str = "customer_id") -> DataFrame:
    """Append the customer rows to a JDBC table, then read the whole table back by key ranges.

    ``key_expr`` is the SQL the range predicates compare; databases that
    store long text as CLOB need a cast there, e.g.
    ``CAST(customer_id AS VARCHAR(128))``.
    """
    from starmart.sources import jdbc

    rows = schemas.conform(customers, schemas.DIM_CUSTOMER)
    jdbc.append_jdbc(rows, url, table, properties)
    bounds = jdbc.key_range_bounds(rows, "customer_id", partitions)
    predicates = jdbc.range_predicates(key_expr, bounds)
    back = jdbc.read_jdbc_ranges(spark, url, table, predicates, properties)
    return schemas.conform(back.toDF(*[c.lower() for c in back.columns]), schemas.DIM_CUSTOMER)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def run_jdbc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Round trip through an in-memory Derby database that lives in this Spark process only."""
    import uuid

    url = f"jdbc:derby:memory:starmart_{uuid.uuid4().hex[:10]};create=true"
    return jdbc_round_trip(spark, Warehouse(spark, root).read("dim_customer"), url, "DIM_CUSTOMER",
                           {"driver": DERBY_DRIVER}, key_expr='CAST("customer_id" AS VARCHAR(256))')


def load_order_folder(spark: SparkSession, folder: str, target: Warehouse, n_stores: int = 10,
                      store_id: int | None = None, seed=builders.DEFAULT_SEED, multi_line: bool = True) -> DataFrame:
    """Read a folder of order CSV files and load it like ``csv_to_warehouse``.

    Raises before any write when the folder holds no loadable file or when
    a required column is missing from every file.
    """
    from starmart.sources.csv_files import check_required_columns, read_order_files

    check_required_columns(spark, folder, multi_line=multi_line)
    lines = read_order_files(spark, folder, multi_line=multi_line)
    return csv_to_warehouse(spark, lines, target, n_stores, store_id, seed)
