"""Repayment model: logistic regression fit, summary, scoring and evaluation.

Fitting uses Spark ML's ``GeneralizedLinearRegression`` (binomial family,
logit link, no penalty), which runs iteratively reweighted least squares:
each iteration is one distributed aggregation over the cached training
rows, and only coefficients reach the driver. Features that are constant
over the kept rows are left out of the fit and reported with a null
estimate, as a singular design has no unique estimate.

Scoring does not go through ``VectorAssembler``: the probability is a plain
column expression ``1 / (1 + exp(-(b0 + sum b_i x_i)))``, so it runs inside
whole-stage codegen and a row with a missing feature keeps a null
probability instead of failing. A fitted model is kept as a small
coefficient table (``RepaymentModel``) that is written and read through
Spark, so a later job on another machine scores new batches without
refitting.

AUC is computed exactly at any size: rows are reduced to (score, positives,
negatives), scores are cut into quantile buckets, bucket-level negative
counts give each bucket's offset (at most a few thousand numbers), and a
window partitioned by bucket gives the negatives ranked below each score.
No step sorts all scores in one task.
"""

from __future__ import annotations

import logging
import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.sources.workspace import checkpoint_root, current_table, replace_table

log = logging.getLogger(__name__)

MODEL_FEATURES = ("balance_amount", "debt_ratio")
DRAFT_FEATURES = ("balance_amount", "debt_ratio", "days_past_due", "risk_flag")
LABEL = "outcome_repaid"
INTERCEPT = "intercept"
PROBABILITY = "predicted_probability"


@dataclass(frozen=True)
class RepaymentModel:
    """Coefficients of a logistic repayment model.

    ``coefficients`` follow ``features``; None marks a feature that was
    constant in training and contributes nothing.
    """

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float | None, ...]

    @classmethod
    def of(cls, intercept: float, **coefficients: float | None) -> RepaymentModel:
        return cls(tuple(coefficients), float(intercept), tuple(coefficients.values()))

    def estimates(self) -> dict[str, float | None]:
        return {INTERCEPT: self.intercept, **dict(zip(self.features, self.coefficients))}

    def linear_predictor(self) -> Column:
        eta = F.lit(float(self.intercept))
        for name, beta in zip(self.features, self.coefficients):
            if beta is not None:
                eta = eta + F.lit(float(beta)) * F.col(name).cast("double")
        return eta

    def probability(self) -> Column:
        """Repayment probability; null when a used feature is null."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Make this the current model at ``path``, a table of coefficients."""
        rows = [(0, INTERCEPT, float(self.intercept))] + [
            (i + 1, f, None if b is None else float(b)) for i, (f, b) in enumerate(zip(self.features, self.coefficients))
        ]
        df = spark.createDataFrame(rows, "position int, term string, estimate double")
        replace_table(df.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RepaymentModel:
        rows = sorted(current_table(spark, path).collect(), key=lambda r: r["position"])
        intercept = rows[0]["estimate"]
        return cls(
            tuple(r["term"] for r in rows[1:]),
            float(intercept),
            tuple(r["estimate"] for r in rows[1:]),
        )


FIXED_SCORING_MODEL = RepaymentModel.of(2.0, balance_amount=-0.00001, debt_ratio=-3.3)
"""Published scoring coefficients used when no model has been fitted."""


def predict_probability(df: DataFrame, model: RepaymentModel, out_col: str = PROBABILITY) -> DataFrame:
    """Append the repayment probability; rows with missing features keep a null."""
    return df.withColumn(out_col, model.probability())


@dataclass
class FitResult:
    model: RepaymentModel
    rows_used: int
    rows_dropped: int
    std_errors: dict[str, float | None]
    null_deviance: float
    residual_deviance: float
    converged: bool = True

    @property
    def n_terms(self) -> int:
        return 1 + sum(b is not None for b in self.model.coefficients)


def _complete(features: Sequence[str], label: str) -> Column:
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def _binomial_deviance(y_sum: float, n: int, p: float) -> float:
    if p <= 0.0 or p >= 1.0:
        return 0.0
    return -2.0 * (y_sum * math.log(p) + (n - y_sum) * math.log(1.0 - p))


def fit_repayment_model(
    rows: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    max_iter: int = 100,
    tol: float = 1e-8,
) -> FitResult:
    """Unpenalised maximum-likelihood logistic regression with an intercept.

    Rows missing the label or any feature are dropped and counted. One
    pass computes the counts and each feature's range; constant features
    get a null estimate. Fails when no row is kept, and warns when the
    estimates still moved after ``max_iter`` passes.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    features = list(features)
    complete = _complete(features, label)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("used"),
        F.sum(F.when(complete, F.col(label).cast("double"))).alias("y_sum"),
        *[F.min(F.when(complete, F.col(f).cast("double"))).alias(f"min_{i}") for i, f in enumerate(features)],
        *[F.max(F.when(complete, F.col(f).cast("double"))).alias(f"max_{i}") for i, f in enumerate(features)],
    ).first()
    used, dropped = int(stats["used"]), int(stats["n"]) - int(stats["used"])
    if used == 0:
        raise ValueError("no training row has the label and every feature")
    active = [f for i, f in enumerate(features) if stats[f"min_{i}"] != stats[f"max_{i}"]]
    y_sum = float(stats["y_sum"] or 0.0)
    p_bar = y_sum / used
    null_dev = _binomial_deviance(y_sum, used, p_bar)
    log.info("repayment fit: %d rows used, %d dropped, features %s", used, dropped, active)

    if not active:
        intercept = math.log(p_bar / (1 - p_bar)) if 0 < p_bar < 1 else float("nan")
        se = 1.0 / math.sqrt(used * p_bar * (1 - p_bar)) if 0 < p_bar < 1 else None
        model = RepaymentModel(tuple(features), intercept, tuple(None for _ in features))
        return FitResult(model, used, dropped, {INTERCEPT: se, **{f: None for f in features}}, null_dev, null_dev)

    train = rows.where(complete).select(
        F.col(label).cast("double").alias("_label"), *[F.col(f).cast("double").alias(f) for f in active]
    )
    # Kept as plain numbers: vectors take several times the space, and every iteration reads all rows again.
    train = train.persist()
    assembled = VectorAssembler(inputCols=active, outputCol="_features").transform(train).select("_label", "_features")
    try:
        glr = GeneralizedLinearRegression(
            family="binomial",
            link="logit",
            regParam=0.0,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
            featuresCol="_features",
            labelCol="_label",
        )
        fitted = glr.fit(assembled)
        summary = fitted.summary
        errors = list(summary.coefficientStandardErrors)
        residual_dev = float(summary.deviance)
        null_dev = float(summary.nullDeviance)
        converged = summary.numIterations < max_iter
    finally:
        train.unpersist()
    if not converged:
        warnings.warn(f"repayment fit did not converge in {max_iter} iterations on {active}", stacklevel=2)

    coef = dict(zip(active, [float(b) for b in fitted.coefficients]))
    se = dict(zip(active, errors[: len(active)]))
    se[INTERCEPT] = errors[-1]
    model = RepaymentModel(tuple(features), float(fitted.intercept), tuple(coef.get(f) for f in features))
    std_errors = {INTERCEPT: se[INTERCEPT], **{f: se.get(f) for f in features}}
    return FitResult(model, used, dropped, std_errors, null_dev, residual_dev, converged)


@dataclass(frozen=True)
class GroupFit:
    """A group's model, or None where its complete rows hold fewer than two outcomes."""

    model: RepaymentModel | None
    rows_used: int
    rows_dropped: int


def fit_by_group(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    label: str = LABEL,
    max_iter: int = 50,
    tol: float = 1e-9,
) -> dict[object, GroupFit]:
    """The same fit as ``fit_repayment_model`` for each value of ``group``, all groups in one pass per iteration.

    Meant for a handful of groups (sources, years): their coefficients go
    into the query as constants. Each iteration adds up, per group, the
    gradient and the curvature of the likelihood over standardised features;
    solving for the next step takes a matrix of a few rows. A feature that is
    constant in a group gets no estimate there.
    """
    complete, k = _complete(features, label), len(features)
    x = [F.when(complete, F.col(f).cast("double")) for f in features]
    stats = rows.groupBy(group).agg(
        F.count_if(complete).alias("used"), F.count_if(~complete).alias("dropped"),
        F.count_distinct(F.when(complete, F.col(label))).alias("labels"),
        *[f(c).alias(f"{name}_{i}") for i, c in enumerate(x) for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))],
    ).collect()
    fits = {r[group]: GroupFit(None, r["used"], r["dropped"]) for r in stats}
    fitted = {r[group]: r for r in stats if r["labels"] == 2}
    if not fitted:
        return fits

    def by_group(value) -> Column:
        """A number that depends on the row's group."""
        chain = F.lit(0.0)
        for key in fitted:
            chain = F.when(F.col(group) == F.lit(key), F.lit(float(value(key)))).otherwise(chain)
        return chain

    used = {key: [i for i in range(k) if r[f"low_{i}"] != r[f"high_{i}"]] for key, r in fitted.items()}
    scaled = [
        (c - by_group(lambda g, i=i: fitted[g][f"mean_{i}"])) * by_group(lambda g, i=i: 1 / fitted[g][f"sd_{i}"] if i in used[g] else 0.0)
        for i, c in enumerate(x)
    ]
    train = rows.where(complete & F.col(group).isin(*fitted)).select(
        group, F.col(label).cast("double").alias("_y"), F.lit(1.0).alias("_z0"), *[z.alias(f"_z{i + 1}") for i, z in enumerate(scaled)]
    )
    train = train.persist()
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    beta = {key: np.zeros(k + 1) for key in fitted}
    moving = set(fitted)
    try:
        for _ in range(max_iter):
            eta = sum((by_group(lambda g, i=i: beta[g][i]) * F.col(f"_z{i}") for i in range(1, k + 1)), by_group(lambda g: beta[g][0]))
            p = 1 / (1 + F.exp(-eta))
            step = train.withColumn("_p", p).groupBy(group).agg(
                *[F.sum((F.col("_y") - F.col("_p")) * F.col(f"_z{i}")).alias(f"g{i}") for i in range(k + 1)],
                *[F.sum(F.col("_p") * (1 - F.col("_p")) * F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"h{i}_{j}") for i, j in pairs],
            )
            for r in step.collect():
                key = r[group]
                if key not in moving:
                    continue
                terms = [0, *[i + 1 for i in used[key]]]
                curvature = np.array([[r[f"h{min(i, j)}_{max(i, j)}"] for j in terms] for i in terms])
                change = np.linalg.lstsq(curvature, np.array([r[f"g{i}"] for i in terms]), rcond=None)[0]
                beta[key][terms] += change
                if np.abs(change).max() <= tol * max(1.0, np.abs(beta[key]).max()):
                    moving.discard(key)
            if not moving:
                break
    finally:
        train.unpersist()
    if moving:
        warnings.warn(f"repayment fit did not converge in {max_iter} iterations for {sorted(map(str, moving))}", stacklevel=2)
    for key, r in fitted.items():
        slopes = {i: float(beta[key][i + 1] / r[f"sd_{i}"]) for i in used[key]}
        intercept = float(beta[key][0]) - sum(b * r[f"mean_{i}"] for i, b in slopes.items())
        model = RepaymentModel(tuple(features), intercept, tuple(slopes.get(i) for i in range(k)))
        fits[key] = GroupFit(model, r["used"], r["dropped"])
    return fits


def coefficient_table(spark: SparkSession, fit: FitResult) -> DataFrame:
    """term, estimate, rows_used, rows_dropped (intercept first)."""
    rows = [(t, e, fit.rows_used, fit.rows_dropped) for t, e in fit.model.estimates().items()]
    return spark.createDataFrame(rows, "term string, estimate double, rows_used long, rows_dropped long")


def _normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def model_summary(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Estimates with standard errors, z and p values, deviances, df and AIC.

    Standard errors are the square roots of the inverse Fisher information's
    diagonal at the estimate; p values are two-sided normal tails.
    """
    k = fit.n_terms
    rows = []
    for term, est in fit.model.estimates().items():
        se = fit.std_errors.get(term)
        if est is None or se is None or (isinstance(est, float) and math.isnan(est)):
            z = p = None
            se = None if est is None else se
        else:
            z = est / se if se else None
            p = _normal_two_sided_p(z) if z is not None else None
        rows.append(
            (
                term,
                est,
                se,
                z,
                p,
                fit.null_deviance,
                fit.residual_deviance,
                fit.rows_used - 1,
                fit.rows_used - k,
                fit.residual_deviance + 2.0 * k,
            )
        )
    schema = (
        "term string, estimate double, std_error double, z_value double, p_value double, "
        "null_deviance double, residual_deviance double, df_null long, df_residual long, aic double"
    )
    return spark.createDataFrame(rows, schema)


def _scored_rows(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def _scored_counts(rows: DataFrame, score: str, label: str, scope_col: str | None, include_all: bool = True) -> DataFrame:
    """(scope, _s, _pos, _neg): labels counted per distinct score, per group and over all.

    Rows are grouped once; scope ``all`` adds up the groups. The result is
    read several times, so it is checkpointed in shared storage.
    """
    checkpoint_root(rows.sparkSession)
    group = F.lit("all") if scope_col is None else F.col(scope_col)
    counts = rows.groupBy(group.alias("scope"), F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    counts = counts.checkpoint(eager=True)
    if scope_col is None or not include_all:
        return counts
    total = counts.groupBy("_s").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    return counts.unionByName(total.withColumn("scope", F.lit("all")))


def _share_won(wins: Column) -> Column:
    """Wins over all pairs of a positive and a negative; null without either. The pairs may exceed any integer."""
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), wins / pairs)


def auc_by_scope(
    scored: DataFrame,
    score: str = PROBABILITY,
    label: str = LABEL,
    scope_col: str | None = "source",
    n_buckets: int = 1024,
    include_all: bool = True,
) -> DataFrame:
    """Exact pairwise AUC per scope (each ``scope_col`` value, plus ``all``).

    AUC = P(score of a positive > score of a negative), ties counting one
    half; null when a scope has no positives or no negatives. Columns:
    scope, n_pos, n_neg, auc. ``include_all=False`` leaves out the ``all``
    scope when only the groups are wanted.

    Rows are reduced to (scope, score, positives, negatives). Bucket edges
    are quantiles of the distinct scores of scope ``all``; every scope is a
    subset of it, so no scope's bucket is larger than ``all``'s. Two small
    results reach the driver: at most ``n_buckets`` edges and one negative
    count per (scope, bucket), whose running sums become each bucket's
    offset. A window per (scope, bucket) then counts the negatives below
    each score inside its bucket.
    """
    from pyspark.ml.feature import Bucketizer

    spark = scored.sparkSession
    per_score = _scored_counts(_scored_rows(scored, score, label), score, label, scope_col, include_all)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # Edges over every scored row bound each scope's buckets (each scope is a subset).
    every = per_score.where(F.col("scope") == "all") if include_all or scope_col is None else per_score
    edges = every.agg(F.percentile_approx("_s", probs, 10000)).first()[0] or []
    inner = sorted({float(e) for e in edges if e is not None and not math.isnan(e)}) or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_bkt", handleInvalid="keep").transform(per_score)

    offsets, running = [], {}
    per_bucket = bucketed.groupBy("scope", "_bkt").agg(F.sum("_neg").alias("_bneg")).collect()
    for r in sorted(per_bucket, key=lambda r: (r["scope"], r["_bkt"])):
        offsets.append((r["scope"], float(r["_bkt"]), running.get(r["scope"], 0)))
        running[r["scope"]] = running.get(r["scope"], 0) + int(r["_bneg"])
    offsets_df = spark.createDataFrame(offsets, "scope string, _bkt double, _off long")

    within = Window.partitionBy("scope", "_bkt").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        bucketed.join(F.broadcast(offsets_df), ["scope", "_bkt"])
        .withColumn("_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0)))
        .withColumn(
            "_wins", F.col("_pos").cast("double") * (F.col("_below").cast("double") + F.col("_neg").cast("double") / 2.0)
        )
    )
    totals = ranked.groupBy("scope").agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum("_wins").alias("_wins"),
    )
    return totals.select(
        "scope",
        "n_pos",
        "n_neg",
        _share_won(F.col("_wins")).alias("auc"),
    )


def auc(scored: DataFrame, score: str = PROBABILITY, label: str = LABEL) -> DataFrame:
    """Exact AUC over all rows: one row of n_pos, n_neg, auc (no row for no input)."""
    return auc_by_scope(scored, score, label, scope_col=None).select("n_pos", "n_neg", "auc")


def binned_auc_by_scope(
    scored: DataFrame,
    score: str = PROBABILITY,
    label: str = LABEL,
    scope_col: str | None = "source",
    n_bins: int = 1000,
    sketch_size: int = 4096,
) -> DataFrame:
    """AUC per scope from quantile sketches of the scores, in one pass and without ordering them.

    Each class of a scope has a mergeable sketch of its scores; scope ``all``
    merges those of the groups. The middles of ``n_bins`` equal shares of a
    class stand for all of it, and ties between classes count one half. At most
    2 * n_bins scores per scope are ever ordered. The error stays near 1 / n_bins
    plus the sketches' own, about 0.001 at this size. Columns: scope, n_pos,
    n_neg, auc.
    """
    rows = _scored_rows(scored, score, label)
    value = F.when(F.isnan(score), F.lit(float("inf"))).otherwise(F.col(score).cast("double"))
    group = F.lit("all") if scope_col is None else F.col(scope_col)
    classes = {"pos": F.col(label) == 1, "neg": F.col(label) == 0}
    sketches = rows.groupBy(group.alias("scope")).agg(
        *[F.count_if(has).alias(f"n_{name}") for name, has in classes.items()],
        *[F.kll_sketch_agg_double(F.when(has, value), sketch_size).alias(f"_{name}") for name, has in classes.items()],
    )
    if scope_col is not None:
        total = sketches.groupBy(F.lit("all").alias("scope")).agg(
            *[F.sum(f"n_{name}").alias(f"n_{name}") for name in classes],
            *[F.kll_merge_agg_double(f"_{name}", sketch_size).alias(f"_{name}") for name in classes],
        )
        sketches = sketches.unionByName(total)
    middles = F.array(*[F.lit((i + 0.5) / n_bins) for i in range(n_bins)])

    def points(name: str) -> Column:
        """The class's scores at the middles, each with its class; none for a class without rows."""
        scores = F.when(F.col(f"n_{name}") > 0, F.kll_sketch_get_quantile_double(f"_{name}", middles))
        found = F.transform(scores, lambda s: F.struct(s.alias("s"), F.lit(name).alias("name")))
        return F.coalesce(found, F.array().cast("array<struct<s:double,name:string>>"))

    scope = ["scope", "n_pos", "n_neg"]
    per_score = sketches.select(*scope, F.explode(F.concat(points("pos"), points("neg"))).alias("point")).groupBy(*scope, "point.s")
    per_score = per_score.agg(*[F.count_if(F.col("point.name") == name).alias(f"_{name}") for name in classes])
    below = F.sum("_neg").over(Window.partitionBy(*scope).orderBy("s")) - F.col("_neg") / 2
    won = per_score.withColumn("_won", F.col("_pos") * below).groupBy(*scope).agg(F.sum("_won").alias("_won"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return won.select(*scope, F.when(both, F.col("_won") / n_bins**2).alias("auc"))


def predicted_class(threshold: float = 0.5, score: str = PROBABILITY) -> Column:
    """1 when the probability is above the threshold (exactly equal is 0)."""
    return F.when(F.col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def evaluation_rows(scored: DataFrame, score: str = PROBABILITY, label: str = LABEL) -> DataFrame:
    """Rows with a balance, a prediction and a label."""
    return scored.where(
        F.col("balance_amount").isNotNull() & F.col(score).isNotNull() & F.col(label).isNotNull()
    )


def evaluate_model(
    scored: DataFrame,
    threshold: float = 0.5,
    score: str = PROBABILITY,
    label: str = LABEL,
    group_col: str | None = None,
) -> DataFrame:
    """Rows kept, accuracy at ``threshold`` and exact AUC; per group if given."""
    rows = evaluation_rows(scored, score, label)
    keys = [group_col] if group_col else []
    acc = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((predicted_class(threshold, score) == F.col(label)).cast("double")).alias("accuracy"),
    )
    if group_col:
        auc = auc_by_scope(rows, score, label, scope_col=group_col, include_all=False)
        auc = auc.select(F.col("scope").alias(group_col), "auc")
        return acc.join(auc, group_col, "left")
    # A keyless aggregate always yields one row, also for no input rows.
    auc = auc_by_scope(rows, score, label, scope_col=None).select("scope", "auc")
    return (
        acc.withColumn("scope", F.lit("all"))
        .join(auc, "scope", "left")
        .select(F.col("n_rows").cast("long").alias("n_rows"), "accuracy", "auc")
    )


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, score: str = PROBABILITY, label: str = LABEL) -> DataFrame:
    """Counts per (predicted, actual) class pair that occurs."""
    rows = evaluation_rows(scored, score, label)
    return rows.groupBy(
        predicted_class(threshold, score).cast("int").alias("predicted"), F.col(label).cast("int").alias("actual")
    ).agg(F.count(F.lit(1)).alias("n"))



def classification_counts(
    scored: DataFrame,
    group_col: str,
    features: Sequence[str] = MODEL_FEATURES,
    threshold: float = 0.5,
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Right and wrong predictions per group, and rows that a missing feature leaves unscored."""
    complete = _complete(features, label)
    positive, repaid = F.col(score) > threshold, F.col(label) == 1
    return scored.groupBy(group_col).agg(
        F.count_if(complete & positive & repaid).alias("true_positives"),
        F.count_if(complete & positive & ~repaid).alias("false_positives"),
        F.count_if(complete & ~positive & ~repaid).alias("true_negatives"),
        F.count_if(complete & ~positive & repaid).alias("false_negatives"),
        F.count_if(~complete).alias("unscored"),
    )


def fit_and_rate(
    rows: DataFrame, group: str, features: dict[str, Sequence[str]], label: str = LABEL
) -> tuple[DataFrame, dict[str, RepaymentModel | None]]:
    """Fit each group on its own features and rate the fit on the group's complete rows.

    Returns (group, term, estimate, rows_used, rows_dropped, auc) and the
    models. Where the complete rows hold fewer than two outcomes there is
    nothing to tell apart: every estimate and the AUC are null, the model None.
    """
    every = sorted({f for own in features.values() for f in own})
    # A feature that is not the group's own is made constant, so it neither drops rows nor gets an estimate.
    own = {f: F.col(group).isin(*[g for g, names in features.items() if f in names]) for f in every}
    rows = rows.select(group, label, *[F.when(own[f], F.col(f).cast("double")).otherwise(0.0).alias(f) for f in every])
    fits = fit_by_group(rows, group, every, label)
    chance = F.lit(None).cast("double")
    for key, fit in fits.items():
        if fit.model is not None:
            chance = F.when(F.col(group) == key, fit.model.probability()).otherwise(chance)
    scored = rows.where(_complete(every, label)).withColumn(PROBABILITY, chance)
    shares = {r["scope"]: r["auc"] for r in auc_by_scope(scored, label=label, scope_col=group, include_all=False).collect()}
    table, models = [], {}
    for key, names in features.items():
        fit = fits.get(key, GroupFit(None, 0, 0))
        estimates = fit.model.estimates() if fit.model else {}
        models[key] = RepaymentModel.of(estimates[INTERCEPT], **{f: estimates[f] for f in names}) if fit.model else None
        table += [(key, term, estimates.get(term), fit.rows_used, fit.rows_dropped, shares.get(key)) for term in (INTERCEPT, *names)]
    schema = f"{group} string, term string, estimate double, rows_used long, rows_dropped long, auc double"
    return rows.sparkSession.createDataFrame(table, schema), models
