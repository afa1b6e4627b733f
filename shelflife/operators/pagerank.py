"""PageRank with a guaranteed relative error bound.

Redistributing the rank of dangling nodes only rescales the solution, so it is enough to solve
``score = 1 + damping * incoming contributions`` and normalize once. The linear system is stored
as *terms*: each row adds ``weight`` times the score of ``src`` to the score of ``dst``, or the
constant ``weight`` if ``src`` is null. The iteration converges monotonically from below, and each
score's relative error is bounded by the largest increase in the next iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.operators.layout import prepare_for_skew_join
from shelflife.sources.scratch import checkpoint, checkpoint_to_parquet

# Stop squaring when the self-join would exceed this multiple of the initial term count.
MAX_GROWTH = 4
STEPS_PER_CHECK = 6


def _substitute_scores(terms: DataFrame, scores: DataFrame) -> DataFrame:
    """Replace each source score in ``terms`` with that source's terms from ``scores``."""
    source_terms = scores.selectExpr("src AS origin", "dst AS src", "weight AS factor")
    products = terms.join(source_terms, "src").selectExpr(
        "origin", "dst", "weight * factor"
    )
    all_terms = terms.filter("src IS NULL").union(products)
    return all_terms.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _apply_repeated_squaring(
    terms: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Square the system until it converges or grows too large; return ``(terms, converged)``.

    On convergence, the constant terms are the solution. Each squaring doubles the iterations
    represented, so six joins replace 64. Lineage graphs are mostly shallow, so their terms get
    sparser with each round; a dense graph hits the size limit early.
    """
    max_products = MAX_GROWTH * terms.count()
    while True:
        endpoints = terms.selectExpr(
            "*", "stack(2, src, false, dst, true) AS (node, gains)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.expr("double(count_if(gains)) * count_if(NOT gains) AS products"),
            F.expr("sum(weight) FILTER (WHERE gains AND src IS NOT NULL) AS rise"),
        )
        num_products, error_bound = node_stats.agg(
            total("products"), F.zeroifnull(F.max("rise"))
        ).first()
        if error_bound < tolerance or num_products > max_products:
            return terms, error_bound < tolerance
        terms = checkpoint_to_parquet(_substitute_scores(terms, terms))


def _iterate_to_convergence(terms: DataFrame, tolerance: float) -> DataFrame:
    """Run fixed-point iteration until convergence and return the scores as constant terms."""
    scores = terms.filter("src IS NULL")
    while True:
        negated_previous = scores.withColumn("weight", -F.col("weight"))
        for _ in range(STEPS_PER_CHECK):
            scores = _substitute_scores(terms, scores)
        scores = checkpoint_to_parquet(scores)
        deltas = (
            scores.union(negated_previous)
            .groupBy("dst")
            .agg(F.sum("weight").alias("rise"))
        )
        if deltas.filter(F.col("rise") >= tolerance).isEmpty():
            return scores


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return each ``node`` with its ``score``, normalized to sum to 1. Edges must be distinct."""
    edges = checkpoint(edges)
    out_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("weight"))
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    terms = edges.join(prepare_for_skew_join(out_weights), "src").union(
        nodes.selectExpr("NULL", "node", "1D")
    )
    terms, converged = _apply_repeated_squaring(checkpoint_to_parquet(terms), tolerance)
    scores = (
        terms.filter("src IS NULL")
        if converged
        else _iterate_to_convergence(terms, tolerance)
    )
    score = F.col("weight") / scores.select(F.sum("weight")).scalar()
    return scores.select(F.col("dst").alias("node"), score.alias("score"))
