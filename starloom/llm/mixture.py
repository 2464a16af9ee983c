"""Mixing sources to target weights by hierarchical budgeting.

Documents hang on a tree of domain, language and source.  A budget of tokens is shared out from
the root by the weights of each node's children.  A leaf can give no more than its tokens times
the allowed epochs; what it falls short of goes to its siblings first, and only what they cannot
take goes up to the ancestors.  Each leaf then gives the first tokens, up to its share, of a
seeded order of its documents: whole epochs first, then the beginning of one more.

The order is that of a hash, so a leaf of any size is cut by comparing hashes.  Sums are taken
per slice of the hash range, and only documents in the slice where the cut falls are sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1 << 12
LEVELS = ("domain", "lang", "source")


def share_out(budget: float, room: Mapping[tuple, float], weights: Mapping[tuple, float]) -> dict[tuple, float]:
    """Shares a budget out over the leaves of a tree.

    ``room`` says how much each leaf (a path) can give.  ``weights`` has the weight of any node
    among its siblings, by path; nodes that it does not name weigh what their leaves hold
    relative to each other.  The shares add up to the budget, or to all room if that is less.
    """
    size, children = defaultdict(float), defaultdict(set)
    for path, amount in room.items():
        for n in range(len(path) + 1):
            size[path[:n]] += amount
            if n:
                children[path[: n - 1]].add(path[:n])
    out: dict[tuple, float] = {}

    def give(node: tuple, amount: float) -> None:
        amount = min(amount, size[node])
        if node in room:
            out[node] = amount
            return
        open_ones, left, shares = sorted(children[node], key=repr), amount, {}
        total = sum(size[c] for c in open_ones) or 1.0
        weight = {c: weights.get(c, size[c] / total) for c in open_ones}
        while open_ones:
            whole = sum(weight[c] for c in open_ones)
            part = {c: left * (weight[c] / whole if whole else 1 / len(open_ones)) for c in open_ones}
            short = [c for c in open_ones if part[c] >= size[c]]
            if not short:
                shares |= part
                break
            shares |= {c: size[c] for c in short}
            left -= sum(size[c] for c in short)
            open_ones = [c for c in open_ones if c not in short]
        for child, part in shares.items():
            give(child, max(0.0, part))

    give((), budget)
    return out


def mix(docs: DataFrame, weights: Mapping[tuple, float], budget: float | None = None,
        max_epochs: int = 1, seed: int = 0, domain: Column | None = None,
        tokens: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
        even_sources: bool = False) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with their ``epoch`` (from 0).

    ``domain`` defaults to one domain for all rows, ``tokens`` to the number of words, and
    ``budget`` to all tokens there are.  With ``even_sources``, every source that ``weights``
    does not name has weight 1.  Null levels are a leaf of their own.  A document is taken whole
    as long as the documents before it leave room.  A column of ``docs`` named ``epoch`` is
    replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "epoch"]
    if domain is None:
        domain = F.lit("all")
    if tokens is None:
        tokens = F.regexp_count(F.col(text_column), F.lit(r"\S+"))
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    path = F.struct(F.coalesce(domain.cast("string"), F.lit("")).alias("domain"),
                    *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS[1:]])
    slice_of = F.shiftrightunsigned("order", 64 - SLICES.bit_length() + 1)
    sizes = (docs.select(path.alias("path"), order.alias("order"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))
             .withColumn("slice", slice_of))
    sums = sizes.groupBy("path", "slice").agg(F.sum("tokens").alias("tokens")).checkpoint()
    # One row per leaf: the tree, whose size does not follow the number of documents.
    held = {tuple(r.path): float(r.tokens) for r in sums.groupBy("path").agg(F.sum("tokens").alias("tokens")).collect()}
    if even_sources:
        weights = dict.fromkeys(held, 1.0) | dict(weights)
    shares = share_out(sum(held.values()) if budget is None else budget,
                       {p: n * max_epochs for p, n in held.items()}, weights)
    # As an Arrow table, these rows need no Python workers when they are read.
    leaves = docs.sparkSession.createDataFrame(pa.table({
        "path": pa.array([dict(zip(LEVELS, p)) for p in held], pa.struct([(level, pa.string()) for level in LEVELS])),
        "epochs": pa.array([int(shares[p] // n) if n else max_epochs for p, n in held.items()], pa.int32()),
        "rest": pa.array([float(shares[p] % n) if n else 0.0 for p, n in held.items()], pa.float64())}))
    # The slice in which each leaf's last epoch ends, and what is left for it.
    running = F.sum("tokens").over(Window.partitionBy("path").orderBy("slice"))
    ends = (sums.withColumn("upto", running).join(leaves, "path").where("upto - tokens < rest and upto >= rest")
            .groupBy("path").agg(F.min(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("end"))
            .select("path", "end.slice", "end.left"))
    within = F.sum("tokens").over(Window.partitionBy("path").orderBy("order"))
    last = (sizes.join(ends, ["path", "slice"]).withColumn("upto", within).where("upto <= left")
            .groupBy("path").agg(F.max("order").alias("last")))
    cuts = (leaves.join(ends.select("path", "slice"), "path", "left").join(last, "path", "left")
            .select(F.col("path").alias("leaf"), "epochs", F.col("slice").alias("end"), "last"))
    row = F.struct(*columns)
    taken = (docs.select(row.alias("row"), path.alias("path"), order.alias("order")).withColumn("slice", slice_of)
             .join(F.broadcast(cuts), F.col("path") == F.col("leaf"))  # one row per leaf of the tree
             .withColumn("more", F.expr("`end` is not null and (slice < `end` or (slice = `end` and order <= last))").cast("int")))
    copies = F.col("epochs") + F.coalesce("more", F.lit(0))
    return (taken.where(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
            .select(*[F.col("row")[c].alias(c) for c in columns], "epoch"))
