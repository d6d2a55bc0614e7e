"""Mixing of sources to target weights by pivotal dependent rounding.

A source's target asks for the same expected number of copies of each of its documents.  The
whole copies are certain; the fractions are rounded to 0 or 1 in pairs: mass moves from one
document of a pair to the other, in random direction and measured in words, until one of
them is integral, and the other goes on.  Words are conserved at every step, so a source
misses its target by less than one document.

The pairing is a reduction tree: documents are dealt into nodes of a bounded size, each node
leaves at most one fractional document, and these meet in the nodes of the next level.
Everything is DataFrame expressions; random draws are hashes of the doc_id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.staging import corpus_table, staged

WEIGHTS = (5.0, 2.0, 1.0)
#: Most copies of a document, and so of a source.
MOST_COPIES = 3
#: Documents per node of the reduction tree, on average.
NODE_DOCS = 32
SEED = 11
_EDGE = 1e-9
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source (one row each in ``sizes``: source, source_size) the words it should give.

    The weights repeat over the sources by code point, null last.  Together the targets are
    all words.  A source that its share would repeat too often stops at its limit, and the
    rest is shared by weight again: with the sources in order of limit per weight, those
    before the first that stays below its limit are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    places = F.array(*[F.lit(w) for w in weights])
    weighed = (sizes.withColumn("weight", F.element_at(places, F.pmod(F.row_number().over(by_name) - 1,
                                                                      F.lit(len(weights))).cast("int") + 1))
               .withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES))))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    rated = weighed.withColumn("rate", left / F.sum("weight").over(onward))
    below = F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))
    return (rated.withColumn("rate", F.min(F.struct(below.isNull(), F.col("most") / F.col("weight"), below.alias("r")))
                             .over(everything)["r"])
            .select("source", "source_size",
                    F.coalesce(F.least("most", F.col("rate") * F.col("weight")), F.col("most")).alias("target")))


def _draw(doc: Column, other: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), doc, other), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _meet(state: Column, new: Column) -> Column:
    """One pivotal step: the open document of ``state`` and ``new`` exchange words until one is
    integral.  The result is open in the other one; the settled one joins ``done``."""
    a, b = state["open"], new
    room_a, room_b = a["size"] * (1 - a["p"]), b["size"] * (1 - b["p"])
    mass_a, mass_b = a["size"] * a["p"], b["size"] * b["p"]
    to_a, to_b = F.least(room_a, mass_b), F.least(room_b, mass_a)
    towards_a = _draw(a["row"], b["row"]) * (to_a + to_b) < to_b
    moved = F.when(towards_a, to_a).otherwise(-to_b)
    p_a = (mass_a + moved) / a["size"]
    p_b = (mass_b - moved) / b["size"]
    settled_a = F.when(towards_a, room_a <= mass_b).otherwise(mass_a <= room_b)
    first, second = _open(a, p_a), _open(b, p_b)
    done = F.when(settled_a, first).otherwise(second)
    return F.struct(F.when(settled_a, second).otherwise(first).alias("open"),
                    F.concat(state["done"], F.array(done)).alias("done"))


def _open(doc: Column, p: Column) -> Column:
    return F.struct(doc["row"].alias("row"), doc["size"].alias("size"), p.alias("p"))


def pivotal_round(units: DataFrame, group: str) -> DataFrame:
    """Rounds ``p`` in (0, 1) of ``units`` (row: a unique key, ``group``, size > 0, p) to extra
    0 or 1 with the sum of size * p kept per group but for one unit.  Returns row, extra."""
    level, settled = 0, []
    units = staged(units.select(F.col(group).alias("grp"), "row", F.col("size").cast("double").alias("size"), "p"),
                   "pivotal-units")
    while True:
        level += 1
        rows = units.groupBy(F.col("grp").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        largest = rows.agg(F.max("rows")).first()[0] or 0
        nodes = F.ceil(F.col("rows") / NODE_DOCS)
        node = F.pmod(F.xxhash64(F.lit(level), "row"), nodes)
        held = (units.join(rows, F.col("grp").eqNullSafe(F.col("name"))).select("grp", "row", "size", "p", node.alias("node"))
                .groupBy("grp", "node").agg(F.sort_array(F.collect_list(F.struct("row", "size", "p"))).alias("docs")))
        start = F.struct(F.col("docs")[0].alias("open"), F.slice("docs", 1, 0).alias("done"))
        met = staged(held.select("grp", F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), start, _meet).alias("s")),
                     "pivotal-level")
        settled.append(met.select(F.explode("s.done").alias("d")).select("d.row", F.round("d.p").cast("int").alias("extra")))
        units = met.select("grp", "s.open.*")
        if largest <= NODE_DOCS:
            break
    last = units.select("row", (_draw(F.col("row"), F.lit(0)) < F.col("p")).cast("int").alias("extra"))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source and text.  Returns per row: row (a key of its own),
    doc_id, source, size (words), source_size, target and copies.  Null texts have no words,
    a null source is a source, and documents without words are taken once.  Rows that repeat a
    doc_id are documents of their own.  Draws depend on doc_id, source, size and the number among
    such repeats alone, so the same rows give the same copies however they are split.  An empty
    table gives an empty mix.
    """
    sized = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    repeats = sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("times"))
    numbered = repeats.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("times")))).drop("times")
    rows = staged(numbered.select(F.struct(*sized.columns, "repeat").alias("row"), *sized.columns), "document-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights)
    ratio = F.least(F.lit(float(MOST_COPIES)), F.try_divide("target", "source_size"))
    wanted = (rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .drop("name").withColumn("copies", F.when(F.col("size") > 0, ratio).otherwise(1.0))
              .withColumn("whole", F.floor(F.col("copies") + _EDGE))
              .withColumn("p", F.greatest(F.lit(0.0), F.col("copies") - F.col("whole"))))
    wanted = staged(wanted, "wanted-copies")
    extra = pivotal_round(wanted.where((F.col("p") > _EDGE) & (F.col("size") > 0)), "source")
    return (wanted.join(extra, "row", "left")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies")))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus."""
    return mix(corpus_table(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights."""
    row = F.struct("doc_id", "source", word_count("text").alias("size"))
    copies = mix(docs).groupBy(F.struct("doc_id", "source", "size").alias("_row")).agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    # Rows that repeat an id share its copies as evenly as whole copies allow.
    number = F.row_number().over(Window.partitionBy("_row").orderBy(F.xxhash64("text")))
    own = F.floor(F.col("_copies") / F.col("_rows")) + (F.col("_number") <= F.col("_copies") % F.col("_rows")).cast("int")
    return (docs.withColumn("_row", row).withColumn("_number", number).join(copies, "_row")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), own.cast("int")))).select(*docs.columns))
