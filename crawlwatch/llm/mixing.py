"""Mixing sources to target weights by hierarchical budgets.

A budget of tokens flows down a tree such as domain, language, source.  Each
node shares its budget among its children by weight.  A child that can't use
its share, because its texts would repeat too often, takes what it can, and
its siblings share the rest; only what no sibling can use returns to the
parent's siblings.  Every leaf then reads its texts in seeded epochs: whole
epochs as often as they fit, then the first texts of one more, up to and with
the text that uses up the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.spark import store

#: Slices of a leaf's order that are summed before any text is compared with its neighbours.
SLICES = 4096


WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, max_epochs: float) -> DataFrame:
    """``*levels, tokens, budget`` for every leaf of the tree.

    ``leaves`` has one row for each leaf with its ``tokens``.  ``weights``
    gives, for a level, the weights of its values among their siblings; values
    that it doesn't name weigh 1, and a level that it doesn't name weighs
    children by their tokens.
    """
    nodes = leaves.where("tokens > 0").withColumn("budget", F.lit(float(budget)))
    for level, given in weights.items():  # a leaf that weighs nothing must not count as room of its parents
        nodes = nodes.where(~F.col(level).isin([value for value, weight in given.items() if weight <= 0]))
    for depth, level in enumerate(levels):
        path, parent = levels[: depth + 1], levels[:depth]
        own = nodes.groupBy(path).agg((F.sum("tokens") * max_epochs).alias("most"), F.max("budget").alias("budget"))
        if level in weights:
            known = F.create_map(*(F.lit(x) for item in weights[level].items() for x in item)) if weights[level] else F.lit(None)
            weight = F.coalesce(known[F.col(level)], F.lit(1.0)) if weights[level] else F.lit(1.0)
        else:
            weight = F.col("most")
        own = own.withColumn("weight", weight.cast("double")).where("weight > 0")
        # Children fill up in the order in which they would run out.  One is full
        # if its share of what those before it leave exceeds what it can take.
        whole = Window.partitionBy(parent)
        fill = whole.orderBy(F.col("most") / F.col("weight"), *path)
        before = fill.rowsBetween(Window.unboundedPreceding, -1)
        taken = F.coalesce(F.sum("most").over(before), F.lit(0.0))
        gone = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        own = own.withColumn("rate", (F.col("budget") - taken) / (F.sum("weight").over(whole) - gone))
        own = own.withColumn("full", F.col("rate") * F.col("weight") >= F.col("most"))
        rate = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), *path, "rate"))).over(whole)["rate"]
        own = own.withColumn("share", F.when(F.col("full"), F.col("most")).otherwise(rate * F.col("weight")))
        nodes = nodes.drop("budget").join(own.select(*path, F.col("share").alias("budget")), path)
    return nodes


def _free(name: str, taken: list[str]) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in (t.lower() for t in taken):
        name += "_"
    return name


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with ``mix_epochs``, how often each is read; rows never read are left out.

    ``levels`` names the levels of the tree from the top and gives each row's
    value; null values form a child of their own.  The budget is
    ``budget_share`` of all tokens.  ``tokens`` defaults to the words of the
    text.  Of its last epoch a leaf reads texts in seeded order until its
    budget is used up, so it exceeds it by less than the last of them.
    Texts without tokens are kept once.  Rows that repeat an id are read or
    left out together.  All columns stay as they are, but for an earlier
    ``mix_epochs``, which is replaced.
    """
    names, plan_name = [_free(f"mix_{n}", docs.columns) for n in levels], _free("mix_plan", docs.columns)
    keys = [F.coalesce(v.cast("string"), F.lit("")).alias(n) for n, v in zip(names, levels.values())]
    n = (word_count(F.col(text_column)) if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0))).alias("tokens")
    rows = store(docs.select(*keys, F.col(id_column).alias("id"), n), "mix-tokens")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    leaves = rows.groupBy(names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, {n: weights[k] for n, k in zip(names, levels) if k in weights}, total * budget_share, max_epochs)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    rest = F.col("budget") - epochs * F.col("tokens")
    # What rounding leaves of a budget of whole epochs is no reason to read another text.
    rest = F.when(rest > F.col("tokens") * 1e-9, rest).otherwise(0.0)
    plan = store(budgets.select(*names, epochs.alias("epochs"), rest.alias("rest")), "mix-plan")

    def place(key: str) -> Column:
        """A text's place in the order of its leaf's last epoch."""
        return F.xxhash64(F.lit(seed), F.col("epochs"), F.col(key))

    # The last epoch ends inside one slice of each leaf's order; only that slice is sorted.
    ordered = rows.join(plan, names).where("tokens > 0").select(*names, "rest", "tokens", place("id").alias("place"))
    ordered = ordered.withColumn("slice", F.shiftright("place", 64 - (SLICES.bit_length() - 1)))
    sums = ordered.groupBy(*names, "slice").agg(F.sum("tokens").alias("inside"), F.max("rest").alias("rest"))
    until = F.sum("inside").over(Window.partitionBy(names).orderBy("slice"))
    last = sums.withColumn("before", until - F.col("inside")).where("before < rest AND before + inside >= rest")
    inner = ordered.join(last.select(*names, "slice", "before"), [*names, "slice"])
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy(names).orderBy("place"))
    ends = inner.withColumn("reached", reached).where("reached >= rest").groupBy(names).agg(F.min("place").alias("end"))
    # Written out, so that the planner knows its size before it decides how to join the texts.
    plan = plan.join(ends, names, "left").select(*names, F.struct("epochs", "end").alias(plan_name))
    plan = store(plan, "mix-ends")

    kept = [docs[c] for c in docs.columns if c != "mix_epochs"]
    whole, end = F.col(plan_name)["epochs"], F.col(plan_name)["end"]
    once = F.xxhash64(F.lit(seed), whole, docs[id_column]) <= end
    empty = ~F.coalesce(docs[text_column], F.lit("")).rlike(WORD) if tokens is None else F.coalesce(tokens, F.lit(0)) == 0
    reads = F.when(empty, 1).otherwise(F.coalesce(whole, F.lit(0)) + F.when(once, 1).otherwise(0)).cast("int")
    return docs.select("*", *keys).join(plan, names, "left").select(*kept, reads.alias("mix_epochs")).where("mix_epochs > 0")
