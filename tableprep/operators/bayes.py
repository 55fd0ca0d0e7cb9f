"""Multinomial naive Bayes over token arrays, fitted and applied as DataFrame aggregates and joins.

The model is two tables: token weights (one row per (token, label) seen in training) and
label terms (one row per label). Nothing is dense, so the model grows with the vocabulary and
is partitioned like any table; there is no per-label vector of a fixed hashed width.

For a token multiset q of size T, the log score of label c is

    log P(c) + sum_t log((n_tc + a) / (N_c + a V))
      = base(c, T) + sum_{t in q, n_tc > 0} log((n_tc + a) / a)

with base(c, T) = log P(c) + T log(a / (N_c + a V)). Only labels that share a token with q
can gain over their base, so the best label is either one of those (found by an equi-join on
the token) or the label with the largest base for that T (a table keyed by T). The posterior
of the winner normalises over every label, using the per-T sum of exp(base) for the labels
that share no token with q. Rows are scored once per distinct token multiset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMMON = 20_000  # so many of the largest weights are sent to every task


@dataclass
class TokenBayes:
    weights: DataFrame  # token, label, bonus
    labels: DataFrame   # label, log_prior, log_miss


def fit_token_bayes(rows: DataFrame, label_col: str, tokens_col: str, smoothing: float) -> TokenBayes:
    """Fit on ``rows`` with a non-NULL ``label_col`` and an array<string> ``tokens_col``.

    Token and row counts come from one partial aggregate per (label, token) in a single pass,
    so a token held by a large share of rows is reduced before the shuffle. The vocabulary size is the only value brought to
    the driver; both tables are checkpointed to the shared folder.
    """
    labelled = rows.select(F.col(label_col).alias("label"), F.col(tokens_col).alias("tokens"))
    # One pass: each row adds a NULL marker (counting the row) beside its non-NULL tokens.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.filter("tokens", lambda t: t.isNotNull()))
    counts = (labelled.select("label", F.explode(marked).alias("token"))
              .groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    tokens = counts.where(F.col("token").isNotNull())
    vocabulary = tokens.select("token").distinct().count()
    per_label = counts.groupBy("label").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("docs"),
        F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.col("n"))), F.lit(0)).alias("tokens"))
    # A window over the label table (one row per label), not over data rows.
    total_docs = F.sum("docs").over(Window.partitionBy())
    labels = per_label.select(
        "label",
        (F.log("docs") - F.log(total_docs)).alias("log_prior"),
        (F.log(F.lit(smoothing)) - F.log(F.col("tokens") + F.lit(smoothing * vocabulary))).alias("log_miss"),
    ).checkpoint()
    weights = tokens.select("token", "label", (F.log(F.col("n") + smoothing) - F.log(F.lit(smoothing))).alias("bonus"))
    return TokenBayes(weights, labels)


def predict_token_bayes(model: TokenBayes, rows: DataFrame, tokens_col: str, label_out: str,
                        confidence_out: str) -> DataFrame:
    """``rows`` plus the most probable label (ties to the smallest) and its posterior.

    ``rows`` is read twice (the distinct arrays, the final join);
    checkpoint it first when it is expensive to recompute.

    Frequent tokens have a weight for nearly every label. The largest weights are therefore
    joined and added up where an array is read, and only the others are found by a shuffle.
    """
    # Each distinct array has a number, stored so that it stays the same: its many scores are shuffled with that and not with the array.
    queries = rows.select(F.col(tokens_col).alias("__q")).distinct().withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    sized = queries.select("__id", "__q", F.size("__q").alias("T"))
    longest = sized.agg(F.max("T")).first()[0] or 0
    # base(c, T) for every label and T = 0 .. the longest array to score.
    steps = F.explode(F.sequence(F.lit(0), F.lit(int(longest)))).alias("T")
    base = model.labels.select("label", "log_prior", "log_miss", steps).select(
        "label", "T", (F.col("log_prior") + F.col("T") * F.col("log_miss")).alias("base"))
    per_t = base.groupBy("T").agg(
        F.min(F.struct((-F.col("base")).alias("neg"), F.col("label"))).alias("__b"),
        F.max("base").alias("M"))
    mass = base.join(per_t.select("T", "M"), "T").groupBy("T").agg(
        F.first("M").alias("M"), F.sum(F.exp(F.col("base") - F.col("M"))).alias("S"))
    per_t = per_t.select("T", (-F.col("__b.neg")).alias("base_best"), F.col("__b.label").alias("base_label")).join(mass, "T")

    least = model.weights.orderBy(F.desc("bonus")).limit(COMMON).agg(F.min("bonus")).first()[0] or 0.0
    tokens, common = sized.select("__id", "T", F.explode("__q").alias("token")), F.col("bonus") > least
    hits = (tokens.join(F.broadcast(model.weights.where(common)), "token")
            .unionByName(tokens.join(model.weights.where(~common), "token"))
            .groupBy("__id", "T", "label").agg(F.sum("bonus").alias("bonus"))
            .join(F.broadcast(model.labels), "label")
            .select("__id", "T", "label", (F.col("log_prior") + F.col("T") * F.col("log_miss")).alias("base"), "bonus"))
    hit_best = hits.groupBy("__id", "T").agg(
        F.min(F.struct((-(F.col("base") + F.col("bonus"))).alias("neg"), F.col("label"))).alias("__h"),
        F.collect_list(F.struct("base", "bonus")).alias("__terms"))
    scored = (sized.join(hit_best, ["__id", "T"], "left").join(F.broadcast(per_t), "T", "left"))
    hit_score = -F.col("__h.neg")
    take_hit = F.col("__h").isNotNull() & (
        (hit_score > F.col("base_best"))
        | ((hit_score == F.col("base_best")) & (F.col("__h.label") <= F.col("base_label"))))
    best = F.when(take_hit, hit_score).otherwise(F.col("base_best"))
    label = F.when(take_hit, F.col("__h.label")).otherwise(F.col("base_label"))
    m = F.greatest(best, F.col("M"))
    terms = F.coalesce(F.col("__terms"), F.array())
    hit_mass = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + F.exp(t["base"] + t["bonus"] - m))
    hit_base = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + F.exp(t["base"] - m))
    rest = F.greatest(F.col("S") * F.exp(F.col("M") - m) - hit_base, F.lit(0.0))
    confidence = F.exp(best - m) / (hit_mass + rest)
    answers = scored.select("__q", label.alias(label_out), F.least(confidence, F.lit(1.0)).alias(confidence_out))
    return rows.join(answers, rows[tokens_col] == answers["__q"], "left").drop("__q")
