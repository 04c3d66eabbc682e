"""Mixing sources to target sizes, as DataFrame expressions only.

A source's size is the number of words in its documents.  Sources share a
budget by weight, but none gets more than ``most`` times its own size; what it
can't take goes to the others by weight.  The targets are therefore
``min(most * size, level * weight)`` for one common level, found by a few
aggregates over the table of sources.

A source's target over its size is its repetition rate.  Each document is taken
``floor(rate)`` times, and once more when a hash of its id and a seed falls
below the fraction.  With documents of very different lengths, one seed can miss
the target by some per cent, so several are tried per source in one aggregate
and the nearest is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.operators.broadcast import broadcast_if_small
from starmart.operators.numbering import global_row_index
from starmart.session import stage

WEIGHTS = (5.0, 2.0, 1.0)
SEEDS = 16
_UNIT = 1 << 52


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _extra(seed: Column | int, fraction: Column) -> Column:
    """Whether a document gets its additional copy under ``seed``."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(F.col("doc_id"), seed.cast("int")), F.lit(_UNIT)) < fraction * _UNIT


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, target, rate`` from ``(source, size)`` rows."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.col("nth") % F.lit(len(weights))
    weighted = stage(
        global_row_index(sources, [F.col("source").asc_nulls_last()], name="nth")
        .select("source", "source_size", (F.col("source_size") * most).alias("limit"),
                F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).alias("weight")), "sources")
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = F.col("limit") <= F.col("weight") * level
        filled, weight, count = weighted.agg(
            F.coalesce(F.sum(F.when(above, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)), F.count_if(above)).first()
        if count == full or not weight:
            break
        level, full = (budget - filled) / weight, count
    target = F.least("limit", F.col("weight") * level) if weight else F.col("limit")
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    return weighted.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def mixing_plan(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target, rate, seed`` per source of ``(doc_id, source, size)`` rows.

    ``share`` is the budget relative to all sizes.  Sources take the
    ``weights`` in turn, in the order of their names by code point, null last.
    """
    targets = broadcast_if_small(stage(source_targets(sizes, share, most, weights), "source-targets"))
    fraction = F.col("rate") - F.floor("rate")
    sums = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .groupBy(targets["source"], "source_size", "target", "rate")
            .agg(*[F.sum(F.col("size") * (F.floor("rate") + _extra(s, fraction).cast("int"))).alias(f"taken{s}")
                   for s in range(SEEDS)]))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{s}") - F.col("target")).alias("off"),
                                             F.lit(s).alias("seed")) for s in range(SEEDS)]))
    return stage(sums.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "mixing-plan")


def copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the plan's columns, prefixed by ``mix_``, and ``mix_copies``, how often each is taken."""
    plan = broadcast_if_small(plan.select(*[F.col(c).alias(f"mix_{c}") for c in plan.columns]))
    fraction = F.col("mix_rate") - F.floor("mix_rate")
    return (docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]))
            .withColumn("mix_copies", (F.floor("mix_rate") + _extra(F.col("mix_seed"), fraction).cast("int"))))


def document_sizes(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_report(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per document.

    ``taken`` is the document's size times its copies.  A null text has size 0;
    documents without a source form a source; rows that repeat a ``doc_id`` are
    taken alike.  An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    return copies(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).cast("bigint").alias("taken"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as it is taken."""
    taken = copies(docs, mixing_plan(document_sizes(docs))).where(F.col("mix_copies") > 0)
    return (taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return mix_report(read_table(spark, root, "documents"))
