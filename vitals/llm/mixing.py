"""Mixing sources to target weights by hierarchical budgeting.

The token budget is handed down a tree of domain, language and source.  At each
node the children share it by weight.  A child that cannot use its share keeps
what it can supply, and the rest goes to its siblings; only what all siblings
together cannot supply was never given to their parent, whose own siblings got
it.  Each leaf then takes its budget from seeded passes over its documents:
whole epochs first, and a prefix of the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.text import read_documents, stored

LEVELS = ("domain", "lang", "source")
SLICES = 65_536
"""Slices of a leaf's seeded order.  Running sums go over slices, and over
documents only within the one slice where the budget ends."""


def tokens(text: str = "text") -> Column:
    """Estimated tokens of a text: one for every four bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` among children (parent columns, name, weight, supply).

    All children that are not exhausted get the same budget per weight.  In the
    order of supply per weight, a child is exhausted if its supply is below the
    level reached once all before it are.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "node")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    nodes = nodes.withColumn("_level", level).withColumn("_done", F.col("supply") <= F.col("_level") * F.col("weight"))
    open_level = F.min(F.when(~F.col("_done"), F.struct(F.col("supply") / F.col("weight"), F.col("_level")))).over(Window.partitionBy(*parent))
    return nodes.withColumn(
        "budget", F.when(F.col("_done"), F.col("supply")).otherwise(F.least("supply", open_level["_level"] * F.col("weight")))).drop("_level", "_done")


def leaf_budgets(leaves: DataFrame, weight: Column, budget: float, epochs: float) -> DataFrame:
    """Budget of each leaf (domain, lang, source, tokens).

    ``weight`` gives each leaf's target weight, which sums up the tree;
    a leaf can supply ``epochs`` times its tokens.
    """
    tree = leaves.withColumns({"weight": weight.cast("double"), "supply": F.col("tokens") * float(epochs)}).where("weight > 0")
    above, parent = tree, []
    for name in LEVELS:
        nodes = tree.groupBy(*parent, name).agg(F.sum("weight").alias("weight"), F.sum("supply").alias("supply"))
        if parent:
            nodes = nodes.join(above, parent)
        else:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        above = _shared(nodes.withColumn("node", F.col(name)), parent or [F.lit(0)]).select(*parent, name, "budget")
        parent = [*parent, name]
    return tree.join(above, parent)


def mix(docs: DataFrame, domain: Column, weight: Column, budget_share: float = 1.0, epochs: int = 4, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with an ``_epoch`` from 0.

    ``domain`` groups the sources; ``weight`` is a leaf's target weight, from
    domain, lang, source and tokens; the budget is ``budget_share`` of all
    tokens.  A document is used up to ``epochs`` times, a row for each.  A null
    language or source is a leaf like any other.  A prefix ends with the last
    document that fits, so a leaf falls short by less than one document.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])  # no clash with the columns added here
    at = {c.lower(): F.col(f"c{i}") for i, c in reversed(list(enumerate(names)))}
    lang, source = (F.coalesce(at[c].cast("string"), F.lit("")) for c in ("lang", "source"))
    keyed = plain.withColumns({"lang": lang, "source": source, "text": at["text"], "_id": at["doc_id"]})
    keyed = keyed.withColumns({"domain": domain, "_tokens": tokens()}).withColumn("_row", F.xxhash64(F.lit(seed), "_id", "text"))
    keyed = keyed.withColumn("_slice", F.pmod("_row", F.lit(SLICES)).cast("int"))

    slices = stored(keyed.groupBy(*LEVELS, "_slice").agg(F.sum("_tokens").alias("n")), "mixing-slices")
    leaves = slices.groupBy(*LEVELS).agg(F.sum("n").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, weight, total * budget_share, epochs).withColumns({
        "_full": F.floor(F.col("budget") / F.col("tokens") + 1e-9)}).withColumn(
        "_rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("_full") * F.col("tokens")))
    before = Window.partitionBy(*LEVELS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each leaf: the slice in which its last epoch ends.
    plan = stored(slices.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(
        budgets.select(*LEVELS, "_full", "_rest"), list(LEVELS)).where(
        "_before <= _rest and _rest < _before + n").select(*LEVELS, "_full", "_rest", "_before", F.col("_slice").alias("_last")), "mixing-plan")

    columns = [*plain.columns, "_copies"]
    chosen = keyed.join(plan, list(LEVELS))
    whole = chosen.where("_slice <> _last").withColumn("_copies", F.col("_full") + (F.col("_slice") < F.col("_last")).cast("int"))
    within = Window.partitionBy(*LEVELS).orderBy("_row", "_id")
    cut = chosen.where("_slice = _last").withColumn(
        "_copies", F.col("_full") + (F.col("_before") + F.sum("_tokens").over(within) <= F.col("_rest")).cast("int"))
    both = whole.select(*columns).unionByName(cut.select(*columns)).where("_copies > 0")
    return both.select(*plain.columns, F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))).alias("_epoch")).toDF(*names, "_epoch")


def domain_of(groups: Mapping[str, list[str]], rest: str = "web") -> Column:
    """Domain of a source by name; sources that are not listed belong to ``rest``."""
    out = F.lit(rest)
    for name, sources in groups.items():
        out = F.when(F.col("source").isin(sources), name).otherwise(out)
    return out


DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "books": ["src5", "src6", "src7"]}
"""Sources of the two curated domains; all others count as web."""

def tempered(power: float = 0.7) -> Column:
    """Weights that lift small leaves: tokens to a power below one."""
    return F.pow(F.col("tokens").cast("double"), F.lit(power))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mixture as large as the corpus, with small sources repeated up to four times."""
    docs = read_documents(spark, sf_dir, "doc_id", "lang", "source", "text")
    mixed = mix(docs, domain_of(DOMAINS), tempered())
    return mixed.select("doc_id", domain_of(DOMAINS).alias("domain"), "lang", "source", F.col("_epoch").alias("epoch"), tokens().alias("n_tokens"))
