"""Mix the sources of a corpus to target weights by hierarchical token budgets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.llm.expressions import unused_name
from adreach.llm.storage import read, stored

BUCKETS = 1024  # parts of a leaf's seeded order whose token sums are compared with its budget


def budgets(leaves: DataFrame, levels: list[str], total: float) -> DataFrame:
    """Share ``total`` tokens out over a tree whose leaves hold ``capacity`` tokens.

    ``levels`` names the key columns from the root down, and ``w_<level>``
    holds the weight of a node among its siblings. At each node the budget is
    split by weight; what a child cannot use goes to its siblings, by weight
    again, until it is used or none has room. Only what a whole subtree cannot
    use passes to its parent's siblings. A weight that is null, zero or less
    gets nothing, and nothing below it counts as room. Adds ``budget``.
    """
    open_path = reduce(Column.__and__, [F.coalesce(F.col(f"w_{level}") > 0, F.lit(False)) for level in levels])
    nodes = leaves.withColumn("_room", F.when(open_path, F.col("capacity")).otherwise(0))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        given = F.first("budget").alias("given") if depth else F.lit(float(total)).alias("given")
        weight = F.greatest(F.coalesce(F.max(f"w_{level}").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("w")
        children = nodes.groupBy(*node).agg(F.sum("_room").cast("double").alias("c"), weight, given)
        # Children that fill up come first: the common level is the highest of those the rest would need.
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        filling = siblings.orderBy(F.try_divide("c", "w").asc_nulls_last(), *node)
        full = F.coalesce(F.sum("c").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("w").over(filling.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("need", F.try_divide(F.col("given") - full, open_weight))
        share = F.least("c", F.coalesce(F.max("need").over(siblings), F.lit(0.0)) * F.col("w"))
        children = children.select(*node, F.greatest(share, F.lit(0.0)).alias("budget"))
        nodes = _join(nodes.drop("budget"), children, node)
    return nodes.drop("_room")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys that may be null, keeping the columns of both once."""
    same = reduce(Column.__and__, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    return left.alias("l").join(right.alias("r"), same).select("l.*", *[f"r.{c}" for c in right.columns if c not in keys])


def mix(docs: DataFrame, tree: dict[str, tuple[Column, Column]], size: float = 0.75, epochs: int = 4, seed: int = 7) -> DataFrame:
    """Select documents so that each branch of ``tree`` gets its share of tokens.

    ``tree`` maps each level's name, from the root down, to the column that
    holds a document's node and the weight of that node among its siblings.
    The budget is ``size`` times the tokens of the corpus; a leaf can give its
    documents up to ``epochs`` times. It gives whole epochs first and then the
    longest beginning of one more epoch, in a seeded order of its own, that
    fits its budget. That epoch passes over documents longer than all that is
    left for it, and siblings get what the leaf then lacks. What remains after
    the beginning goes to the shortest documents behind it, so that in the end
    less is left than any unused document needs. Tokens are words between ASCII
    white space.

    Returns the columns of ``docs`` with n_tokens, epoch (from 0) and the
    levels as ``level_<name>``; where ``docs`` has a column of such a name, the
    new one gets an underscore more. Missing nodes form a node of their own. Rows
    that repeat a doc_id go together; rows without one are ordered by text. A
    document without words costs nothing and comes with its leaf; a leaf
    without any words gives its documents once.
    """
    keys = [unused_name(docs, f"level_{name}") for name in tree]
    n_tokens, epoch = unused_name(docs, "n_tokens"), unused_name(docs, "epoch")
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    named = {"n_tokens": words.cast("long")} | {k: node.cast("string") for k, (node, _) in zip(keys, tree.values())}
    weights = {f"w_{k}": w.cast("double") for k, (_, w) in zip(keys, tree.values())}
    own = F.coalesce(F.xxhash64(F.when(F.col("doc_id").isNotNull(), F.col("doc_id")), F.when(F.col("doc_id").isNull(), F.col("text"))))
    new = {**named, **weights, "_own": own}
    placed = docs.select(F.struct("*").alias("doc"), *[column.alias(name) for name, column in new.items()])
    sizes = stored(placed.drop("doc"), "mixing_sizes")
    placed = placed.drop(*weights)

    leaves = sizes.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"), *[F.max(w).alias(w) for w in weights])
    total = (sizes.agg(F.sum("n_tokens")).first()[0] or 0) * size
    whole = F.least(F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9), F.lit(epochs))
    whole = F.when(F.col("tokens") == 0, 1).otherwise(whole)
    rest = F.round(F.col("budget") - F.col("whole") * F.col("tokens"), 6)

    def split(leaves: DataFrame, job: str) -> DataFrame:
        return stored(budgets(leaves, keys, total).withColumn("whole", whole).withColumn("rest", rest), job)

    leaves = split(leaves.withColumn("capacity", F.col("tokens") * epochs), "mixing_budgets")
    # Documents longer than what is left for a further epoch cannot be used: what a leaf lacks without them goes to its siblings.
    short = F.sum(F.when(F.col("n_tokens") <= F.col("rest"), F.col("n_tokens")).otherwise(0)).alias("short")
    usable = _join(sizes.select("n_tokens", *keys), leaves.select(*keys, "rest"), keys).groupBy(*keys).agg(short)
    lacking = (F.col("whole") < epochs) & (F.col("short") < F.col("rest"))
    capacity = F.when(lacking, F.col("whole") * F.col("tokens") + F.col("short")).otherwise(F.col("capacity"))
    leaves = _join(leaves, usable, keys).withColumn("capacity", capacity).drop("budget", "whole", "rest", "short")
    leaves = split(leaves, "mixing_leaves").select(*keys, "whole", "rest")

    # The part of a further epoch: find the bucket of the seeded order where the budget ends, then the row inside it.
    turn = F.xxhash64(F.lit(seed), F.col("whole"), F.col("_own"))
    ordered = _join(sizes.select("_own", "n_tokens", *keys), leaves, keys).withColumn("_turn", turn).where("n_tokens <= rest")
    part = F.shiftrightunsigned("_turn", 64 - BUCKETS.bit_length() + 1)
    ordered = ordered.withColumn("_part", part)
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("n_tokens").alias("sum"), F.first("rest").alias("rest"))
    up_to = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("ahead", F.sum("sum").over(up_to) - F.col("sum"))
    last = parts.where("ahead <= rest and ahead + sum > rest").select(*keys, "_part", "ahead")
    inside = _join(ordered, last, [*keys, "_part"]).groupBy(*keys, "_turn").agg(
        F.sum("n_tokens").alias("sum"), F.first("rest").alias("rest"), F.first("ahead").alias("ahead"), F.first("_part").alias("_part")
    )
    running = Window.partitionBy(*keys).orderBy("_turn").rowsBetween(Window.unboundedPreceding, 0)
    used = F.col("ahead") + F.sum("sum").over(running)
    fits = F.col("used") <= F.col("rest")
    end = inside.withColumn("used", used).groupBy(*keys).agg(
        F.first("_part").alias("last_part"),
        F.max(F.when(fits, F.col("_turn"))).alias("last_turn"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("used"))), F.first("ahead"))).alias("left"),
    )
    same = reduce(Column.__and__, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    plan = stored(leaves.alias("a").join(end.alias("b"), same, "left").select("a.*", "last_part", "last_turn", "left"), "mixing_plan")
    beginning = F.col("last_part").isNull() | (F.col("_part") < F.col("last_part"))
    beginning |= (F.col("_part") == F.col("last_part")) & F.coalesce(F.col("_turn") <= F.col("last_turn"), F.lit(False))
    short = stored(_shortest(_join(ordered.drop("whole", "rest"), plan, keys).where(~beginning), keys), "mixing_shortest")

    chosen = _join(placed, plan, keys).withColumn("_turn", turn).withColumn("_part", part)
    sized = reduce(Column.__and__, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]) & F.expr("l.n_tokens = r.n_tokens")
    chosen = chosen.alias("l").join(short.alias("r"), sized, "left").select("l.*", "r.up_to")
    extra = beginning | F.coalesce(F.col("_turn") <= F.col("up_to"), F.lit(False))
    copies = F.col("whole") + F.when(extra & (F.col("n_tokens") <= F.col("rest")) & (F.col("rest") > 0) & (F.col("whole") < epochs), 1).otherwise(0)
    times = F.when(copies > 0, F.sequence(F.lit(0), (copies - 1).cast("int")))
    return chosen.withColumn("epoch", F.explode(times)).select(
        "doc.*", F.col("n_tokens").alias(n_tokens), *keys, F.col("epoch").alias(epoch)
    )


def _shortest(behind: DataFrame, keys: list[str]) -> DataFrame:
    """Which documents behind the beginning of an epoch still fit into what is ``left``, the shortest first.

    Returns the leaf, n_tokens and the last turn, ``up_to``, that a document of
    this length may have. Fewer than ``left`` documents of one length can fit,
    and less than one document's length is left, so few turns are compared.
    """
    behind = behind.where("n_tokens <= left")
    shorter = Window.partitionBy(*keys).orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    lengths = behind.groupBy(*keys, "n_tokens").agg(F.count(F.lit(1)).alias("count"), F.first("left").alias("left"))
    room = F.col("left") - F.coalesce(F.sum(F.col("n_tokens") * F.col("count")).over(shorter), F.lit(0))
    fit = F.when(F.col("n_tokens") == 0, F.col("count")).otherwise(F.least("count", F.floor(room / F.greatest("n_tokens", F.lit(1)))))
    lengths = stored(lengths.withColumn("fit", fit.cast("long")).where("fit > 0").drop("left"), "mixing_lengths")
    whole = lengths.where("fit = count").select(*keys, "n_tokens", F.lit((1 << 63) - 1).alias("up_to"))
    partly = lengths.where("fit < count")
    most = partly.agg(F.max("fit")).first()[0] or 0
    places = Window.partitionBy(*keys, "n_tokens").orderBy("_turn")
    turns = _join(behind.select(*keys, "n_tokens", "_turn"), partly, [*keys, "n_tokens"])
    turns = turns.withColumn("place", F.row_number().over(places)).where(F.col("place") <= most + 1)
    turns = turns.groupBy(*keys, "n_tokens", "_turn").agg(F.max("place").alias("place"), F.first("fit").alias("fit"))
    return whole.unionByName(turns.where("place <= fit").groupBy(*keys, "n_tokens").agg(F.max("_turn").alias("up_to")))


def form(text: Column) -> Column:
    """A domain read off the text itself: table-like lines, or prose."""
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return F.when(bars * 50 > F.length(text), "table").otherwise("prose")


def balanced_tree() -> dict[str, tuple[Column, Column]]:
    """Mostly prose, English at twice the weight of any other language, and sources alike."""
    return {
        "domain": (form(F.col("text")), F.when(form(F.col("text")) == "prose", 9).otherwise(1)),
        "lang": (F.col("lang"), F.when(F.col("lang") == "en", 2).otherwise(1)),
        "source": (F.col("source"), F.lit(1)),
    }


def mixed_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of the mixed corpus, one row for each epoch that uses one; texts stay in the documents table."""
    mixed = mix(read(spark, source_dir, "documents"), balanced_tree())
    return mixed.select("doc_id", F.col("level_domain").alias("domain"), "lang", "source", "n_tokens", "epoch")
