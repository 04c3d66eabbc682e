"""Streaming jobs on small made-up arrivals written as one Parquet file each."""

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from starmart import schemas
from starmart.streaming import ingest

COLUMNS = schemas.column_names(schemas.LANDED_LINES)


def line(order_id, order_date, sales, region, source_file, source_line, loaded_at, product="P-1"):
    return {"order_id": order_id, "order_date": order_date, "customer_id": "C-1", "customer_name": "Ada",
            "product_id": product, "product_name": "Lamp", "category": "Home", "sub_category": "Light",
            "quantity": "1", "sales": sales, "region": region, "source_file": source_file,
            "source_line": source_line, "loaded_at": loaded_at}


def stage(folder, arrivals):
    """Write each arrival as one file, with modification times in arrival order."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([(c, pa.string()) for c in COLUMNS[:12]] + [("source_line", pa.int64()),
                                                                    ("loaded_at", pa.timestamp("us"))])
    for i, rows in enumerate(arrivals):
        path = os.path.join(folder, f"arrival-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows, columns=COLUMNS), schema=schema,
                                            preserve_index=False), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_daily_region_watermark_and_late_lines(spark, tmp_path):
    t = dt.datetime(2021, 2, 1)
    arrivals = [
        [line("O-1", "2021-01-10", "10", "East", "a.csv", 2, t)],
        [line("O-2", "2021-01-20", "20", "East", "b.csv", 2, t + dt.timedelta(days=1))],
        [line("O-3", "2021-01-05", "5", "East", "c.csv", 2, t + dt.timedelta(days=2)),
         line("O-4", "2021-01-14", "14", None, "c.csv", 3, t + dt.timedelta(days=2)),
         line("O-5", "2021-01-13", "13", None, "c.csv", 4, t + dt.timedelta(days=2))],
    ]
    stage(str(tmp_path / "landing"), arrivals)
    out = str(tmp_path / "out")
    run(ingest.start_daily_region_sales(ingest.landed_line_stream(spark, str(tmp_path / "landing")), out,
                                        str(tmp_path / "checkpoint")))
    totals = {(r.order_day.isoformat(), r.region): (float(r.revenue), r.lines)
              for r in ingest.daily_region_sales(spark, out).collect()}
    # The third arrival's watermark is 2021-01-20 minus 7 days: the 01-05 line is late, 01-13 is not.
    assert totals == {("2021-01-10", "East"): (10.0, 1), ("2021-01-20", "East"): (20.0, 1),
                      ("2021-01-14", None): (14.0, 1), ("2021-01-13", None): (13.0, 1)}
    assert [r.order_id for r in ingest.late_lines(spark, out).collect()] == ["O-3"]
    closed = {r.order_day.isoformat() for r in spark.read.parquet(f"{out}/closed_days").collect()}
    assert closed == {"2021-01-10"}


def test_copies_within_thirty_days_are_dropped(spark, tmp_path):
    t = dt.datetime(2021, 1, 1)
    days = [0, 20, 40, 50, 81]
    arrivals = [[line("O-1", "2020-12-30", "10", "East", f"f{d}.csv", 2, t + dt.timedelta(days=d))] for d in days]
    arrivals[1].append(line("O-2", "2020-12-30", "10", "East", "f20.csv", 3, t + dt.timedelta(days=20)))
    stage(str(tmp_path / "landing"), arrivals)
    out = str(tmp_path / "out")
    run(ingest.start_line_dedupe(ingest.landed_line_stream(spark, str(tmp_path / "landing")), out,
                                 str(tmp_path / "checkpoint")))
    got = sorted((r.order_id, r.source_file) for r in ingest.deduped_lines(spark, out).collect())
    assert got == [("O-1", "f0.csv"), ("O-1", "f40.csv"), ("O-1", "f81.csv"), ("O-2", "f20.csv")]


def test_fact_stream_keeps_first_line_across_restart(spark, tmp_path):
    t = dt.datetime(2021, 3, 1)
    first = [[line("O-1", "3/1/2021", "1", "East", "a.csv", 3, t), line("O-1", "3/1/2021", "2", "East", "a.csv", 2, t,
                                                                          product="P-2")]]
    later = [[line("O-1", "3/1/2021", "9", "East", "b.csv", 2, t + dt.timedelta(days=1)),
              line("O-2", "bad date", "9", "East", "b.csv", 3, t + dt.timedelta(days=1))]]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    fact, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    stage(landing, first)
    for q in ingest.start_fact_stream(ingest.landed_line_stream(spark, landing), fact, quarantine, checkpoint, store_id=4):
        run(q)
    stage(landing + "-more", later)
    os.replace(landing + "-more/arrival-000.parquet", landing + "/arrival-001.parquet")
    for q in ingest.start_fact_stream(ingest.landed_line_stream(spark, landing), fact, quarantine, checkpoint, store_id=4):
        run(q)
    rows = [(r.sale_id, r.product_id, float(r.total_sale_amount), r.store_id) for r in spark.read.parquet(fact).collect()]
    assert rows == [("O-1", "P-2", 2.0, 4)]
    assert [(r.order_id, r.reason) for r in spark.read.parquet(quarantine).collect()] == [("O-2", "bad_date")]


def test_lines_without_copy_are_kept_however_their_files_arrive(spark, tmp_path):
    t = dt.datetime(2021, 1, 10)
    # Made-up lines: four files of one landing time, then one that landed earlier but shows up last.
    arrivals = [[line(f"O-{i}", "2020-12-30", "10", "East", f"f{i}.csv", 2, t)] for i in range(4)]
    arrivals.append([line("O-9", "2020-12-30", "10", None, "f9.csv", 2, t - dt.timedelta(days=60)),
                     line("O-9", "2020-12-30", "10", None, "f9.csv", 3, t - dt.timedelta(days=60))])
    stage(str(tmp_path / "landing"), arrivals)
    out = str(tmp_path / "out")
    run(ingest.start_line_dedupe(ingest.landed_line_stream(spark, str(tmp_path / "landing")), out,
                                 str(tmp_path / "checkpoint")))
    got = sorted((r.order_id, r.source_line) for r in ingest.deduped_lines(spark, out).collect())
    assert got == [("O-0", 2), ("O-1", 2), ("O-2", 2), ("O-3", 2), ("O-9", 2)]


def test_copies_are_looked_up_among_recent_lines(spark, tmp_path):
    t, out = dt.datetime(2021, 1, 10), str(tmp_path / "out")
    step = ingest.line_dedupe_batch(out)
    days = [0, 100, 120]
    for n, day in enumerate(days):
        landed = [line(f"O-{i}", "2020-12-30", "10", "East", f"f{n}.csv", i, t + dt.timedelta(days=day)) for i in range(5 - n)]
        # Made-up lines without a value, each in another column, are no copies of each other.
        landed.append({**landed[0], "region": "X", ("category", "sub_category", "quantity")[n]: None})
        stage(str(tmp_path / f"landing-{n}"), [landed])
        step(spark.read.parquet(str(tmp_path / f"landing-{n}")), n)
    assert [ingest.deduped_lines(spark, out).where(f"source_file = 'f{n}.csv'").count() for n in range(3)] == [6, 5, 1]
    recent = ingest._emitted_since(spark, out, 2, t + dt.timedelta(days=90))
    assert recent.count() == 5
    plan = recent._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    assert plan.collectLeaves().head().metrics().apply("numOutputRows").value() == 5


def test_copies_of_lines_stored_without_their_day_are_dropped(spark, tmp_path):
    t, out = dt.datetime(2021, 1, 10), str(tmp_path / "out")
    stage(f"{out}/batch_id=0", [[line("O-1", "2020-12-30", "10", None, "a.csv", 2, t)]])
    stage(str(tmp_path / "landing"), [[line(f"O-{n}", "2020-12-30", "10", None, "b.csv", n, t + dt.timedelta(days=1)) for n in (1, 2)]])
    ingest.line_dedupe_batch(out)(spark.read.parquet(str(tmp_path / "landing")), 1)
    assert sorted((r.order_id, r.source_file) for r in ingest.deduped_lines(spark, out).collect()) == [("O-1", "a.csv"), ("O-2", "b.csv")]


def test_one_arrival_may_span_micro_batches(spark, tmp_path):
    t = dt.datetime(2021, 2, 1)
    arrivals = [[line("O-1", "2021-01-30", "10", "East", "a.csv", 2, t)],
                [line("O-2", "2021-01-02", "20", "East", "b.csv", 2, t)],
                [line("O-3", "2021-01-02", "5", "East", "c.csv", 2, t + dt.timedelta(days=1))]]
    stage(str(tmp_path / "landing"), arrivals)
    out = str(tmp_path / "out")
    run(ingest.start_daily_region_sales(ingest.landed_line_stream(spark, str(tmp_path / "landing")), out,
                                        str(tmp_path / "checkpoint")))
    totals = {(r.order_day.isoformat(), float(r.revenue), r.lines) for r in ingest.daily_region_sales(spark, out).collect()}
    assert totals == {("2021-01-30", 10.0, 1), ("2021-01-02", 20.0, 1)}
    assert [r.order_id for r in ingest.late_lines(spark, out).collect()] == ["O-3"]


def arrivals_with_repeats():
    t = dt.datetime(2021, 2, 1, 10, 30)
    return t, [
        [line("O-1", "2021-01-30", "10", "East", "a.csv", 2, t), line("O-2", "TBD", "7", "East", "a.csv", 3, t),
         line("O-3", "2021-01-02", "123456789012345678.5", "East", "a.csv", 4, t, product="P-2")],
        [line("O-1", "2021-01-30", "10", "East", "a.csv", 2, t + dt.timedelta(days=1)),
         {**line("O-4", "2021-01-31", "5", None, "b.csv", 2, t + dt.timedelta(days=1)), "customer_id": "C-2", "customer_name": None},
         line("O-5", "2021-01-31", "5", None, "old/b.csv", 2, t + dt.timedelta(days=1))],
        [{**line("O-6", "2021-01-31", None, None, "c.csv", 2, t + dt.timedelta(days=2), product="P-3"), "customer_id": "C-2"}],
    ]


def test_product_totals_after_each_arrival(spark, tmp_path):
    _, arrivals = arrivals_with_repeats()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    wide = Decimal("123456789012345678.5")
    wanted = [{"P-1": (10, 1), "P-2": (wide, 1)}, {"P-1": (15, 2), "P-2": (wide, 1)},
              {"P-1": (15, 2), "P-2": (wide, 1), "P-3": (None, 1)}]
    for n, want in enumerate(wanted, 1):
        stage(landing, arrivals[:n])
        run(ingest.start_product_totals(ingest.landed_line_stream(spark, landing), out, str(tmp_path / "checkpoint")))
        assert {r.product_id: (r.revenue, r.lines) for r in ingest.latest_result(spark, out).collect()} == want


def test_product_totals_of_many_arrivals_at_once(spark, tmp_path):
    t, arrivals = arrivals_with_repeats()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stage(landing, arrivals)
    run(ingest.start_product_totals(ingest.landed_line_stream(spark, landing, files_per_batch=3), out,
                                    str(tmp_path / "checkpoint")))
    days = {(r.product_id, (r.loaded_at - t).days): (r.revenue, r.lines)
            for r in ingest.product_total_updates(spark, out).collect()}
    wide = Decimal("123456789012345678.5")
    assert days == {("P-1", 0): (10, 1), ("P-2", 0): (wide, 1), ("P-1", 1): (15, 2), ("P-3", 2): (None, 1)}


def test_each_customer_is_new_once(spark, tmp_path):
    t, arrivals = arrivals_with_repeats()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    stored = spark.createDataFrame([("C-2",), (None,)], "customer_id string")
    for n in (1, 3):
        stage(landing, arrivals[:n])
        run(ingest.start_new_customers(ingest.landed_line_stream(spark, landing), stored, out, str(tmp_path / "checkpoint")))
    rows = [tuple(r) for r in ingest.streamed_rows(spark, out, ingest.CUSTOMER_SIGHTINGS).collect()]
    assert sorted(rows) == [("C-1", t, "Ada", False), ("C-2", t + dt.timedelta(days=1), None, True)]


def test_landing_monitor(spark, tmp_path):
    t, arrivals = arrivals_with_repeats()
    stage(str(tmp_path / "landing"), arrivals)
    out = str(tmp_path / "out")
    run(ingest.start_landing_monitor(ingest.landed_line_stream(spark, str(tmp_path / "landing")), out, str(tmp_path / "checkpoint")))
    hour = t.replace(minute=0)
    got = {r.hour: (r.files, r["lines"], r.ignored, r.rejected, r.late) for r in ingest.latest_result(spark, out).collect()}
    assert got == {hour: (1, 3, 0, 1, 1), hour + dt.timedelta(days=1): (3, 3, 1, 0, 0), hour + dt.timedelta(days=2): (1, 1, 0, 0, 0)}
