"""Model jobs over the delinquency counters: logistic scorecards and boosted trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import boosting, models, sampling, woe
from riskfold.operators.boosting import BoostedTrees, Settings
from riskfold.operators.metrics import auc_ks, classification_metrics
from riskfold.operators.scorecard import fit_scorecard
from riskfold.plans.common import OD_FEATURES, delinquency
from riskfold.plans.delinquency_jobs import _date_cols
from riskfold.plans.selection_jobs import (delinquency_selection, read_feature_list, split_rows,
                                           write_feature_list)
from riskfold.session import fresh_dir
from riskfold.sources.store import fixed_table, read_stored

DAY_FEATURES = ["snap_days", "first_od_days", "last_od_days"]
GBT_FEATURES = OD_FEATURES + DAY_FEATURES
FOLD_SEED = "fold:0"
VALID_SEED = "valid:0"


def gbt_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled delinquency rows with split side, day features and raw counters."""
    ds = delinquency(spark, root)
    rows = split_rows(ds.select("entity", "label", *OD_FEATURES, *_date_cols()))
    return rows.where(F.col("label").isNotNull())


def _selected_woe(spark: SparkSession, root: str):
    sel = delinquency_selection(spark, root)
    names = [r["feature"] for r in sel.selected.orderBy("rank").collect()]
    labelled = sel.rows.where(F.col("label").isNotNull())
    wide = woe.woe_transform_wide(labelled, sel.bin_table, names, keep=["entity", "split", "label"])
    return sel, names, wide


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of an L2 (C = 1) logistic regression on the selected WOE features."""
    _, names, wide = _selected_woe(spark, root)
    train = models.assemble(wide.where(F.col("split") == "train"), names, keep=["label"], missing=None)
    model = models.fit_logistic(train, 1.0, "l2")
    models.save_model(model, fresh_dir(spark, "logistic_model"))
    return models.coefficient_table(spark, model, names)


def logistic_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean 5-fold AUC for 7 values of C and L1/L2, the best refit and saved as a scorecard."""
    sel = delinquency_selection(spark, root)
    names = [r["feature"] for r in sel.selected.orderBy("rank").collect()]
    card, result = fit_scorecard(sel.train, sel.bin_table, names)
    card.save(spark, fresh_dir(spark, "logistic_grid_scorecard"))
    return result


def train_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def fit_boosted(spark: SparkSession, rows: DataFrame, features: list[str], key: str = "entity", settings: Settings = Settings()) -> tuple[BoostedTrees, str]:
    """The boosted trees of ``rows``' training side, and the folder where their nodes are kept."""
    model = boosting.train(train_side(rows), features, [settings], key=key)[0][0]
    return model, model.save(spark, fresh_dir(spark, "boosted_model"))


def score_boosted(spark: SparkSession, path: str, rows: DataFrame, key: str = "entity") -> DataFrame:
    """``key``, split, label and score of every row, by the stored nodes."""
    return boosting.score_nodes(rows, boosting.load_nodes(spark, path), [key, "split", "label"])


def boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree probability of bad for every labelled row, train and test."""
    rows = fixed_table(gbt_rows(spark, root))
    _, path = fit_boosted(spark, rows, GBT_FEATURES)
    return score_boosted(spark, path, rows)


def boosted_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every split and leaf of the boosted model, for review and for scoring elsewhere."""
    _, path = fit_boosted(spark, fixed_table(gbt_rows(spark, root)), GBT_FEATURES)
    return read_stored(spark, path).drop("base", "loss")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the boosted model before saving and after loading it back."""
    rows = fixed_table(gbt_rows(spark, root))
    model, path = fit_boosted(spark, rows, GBT_FEATURES)
    before = boosting.score_nodes(rows, model.nodes(spark).collect(), ["entity"], "score_before")
    after = boosting.score_nodes(rows, boosting.load_nodes(spark, path), ["entity"], "score_after")
    return before.join(after, "entity")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Split count per feature of the boosted model, top 35 by count then name."""
    _, path = fit_boosted(spark, fixed_table(gbt_rows(spark, root)), GBT_FEATURES)
    return importance_table(read_stored(spark, path))


def importance_table(nodes: DataFrame, top: int = 35) -> DataFrame:
    """Splits of each feature in a model's nodes, most first and then by name, cut after ``top``."""
    counts = nodes.where("feature is not null").groupBy("feature").agg(F.count("*").alias("splits"))
    rows = counts.orderBy(F.desc("splits"), "feature").limit(top).collect()
    return nodes.sparkSession.createDataFrame([(i, r["feature"], r["splits"]) for i, r in enumerate(rows, 1)], "rank int, feature string, splits bigint")


def boosted_on_selected(spark: SparkSession, root: str) -> DataFrame:
    """The boosted model on all raw features and on the stored scorecard selection."""
    sel = delinquency_selection(spark, root)
    path = write_feature_list(sel.selected, fresh_dir(spark, "feature_list"))
    chosen = read_feature_list(spark, path)
    rows = fixed_table(gbt_rows(spark, root))
    out = None
    for name, feats in (("all", GBT_FEATURES), ("selected", chosen)):
        _, path = fit_boosted(spark, rows, feats)
        scored = score_boosted(spark, path, rows)
        m = classification_metrics(scored, ["split"]).join(auc_ks(scored, ["split"]), "split")
        m = m.select(F.lit(name).alias("model"), "split", F.col("n").alias("n_rows"), "auc", "ks", "accuracy")
        out = m if out is None else out.unionByName(m)
    return out


#: Trees grown leaf by leaf for squared loss.
LEAFWISE = Settings(rounds=20, leaves=31, rate=0.05, rows=0.8, features=0.9, redraw=5, loss="squared")


def with_validation(rows: DataFrame, key: str = "entity") -> DataFrame:
    """A fifth of the training rows, drawn by a seeded hash, become the validation split, with ``fold`` 1."""
    drawn = sampling.train_test_split(train_side(rows).select(key), seed=VALID_SEED, test_share=0.2, key=key, split_col="drawn")
    marked = rows.join(drawn, key, "left").withColumn("split", F.when(F.col("drawn") == "test", "validation").otherwise(F.col("split"))).drop("drawn")
    return fixed_table(marked.withColumn("fold", (F.col("split") == "validation").cast("int")))


def fit_leafwise(rows: DataFrame, features: list[str], watch: tuple[str, ...], key: str = "entity", patience: int = 5) -> tuple[BoostedTrees, int]:
    """The model cut at the round kept, with its whole curve, and that round.

    It is the first best round of the metric that ended training, of the squared
    error if both or neither did.
    """
    model = boosting.train(rows.where("split <> 'test'"), features, [LEAFWISE], (1,), key, "fold", patience, watch)[0][0]
    auc, l2 = ([r[0][k] for r in model.curve] for k in (0, 1))
    best_auc, best_l2 = boosting.first_best(auc), boosting.first_best(l2, least=True)
    only_auc = len(auc) - 1 - best_auc >= patience > len(l2) - 1 - best_l2 and "auc" in watch
    kept = (best_auc if only_auc else best_l2) + 1
    model.trees = model.trees[:kept]
    return model, kept


def boosted_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Squared-loss boosted trees, stopped early on a validation split of the training rows."""
    rows = with_validation(gbt_rows(spark, root))
    model, kept = fit_leafwise(rows, GBT_FEATURES, ("l2",))
    curve = [(i, r[0][1]) for i, r in enumerate(model.curve, 1)]
    spark.createDataFrame(curve, "round int, l2 double").write.parquet(fresh_dir(spark, "validation_curve"))
    path = model.save(spark, fresh_dir(spark, "boosted_regressor"))
    return score_boosted(spark, path, rows).withColumn("best_round", F.lit(kept).cast("int"))


def _cv_rows(spark: SparkSession, root: str) -> DataFrame:
    return fixed_table(sampling.assign_folds(train_side(gbt_rows(spark, root)), 5, FOLD_SEED, "entity"))


def auc_curve(model: BoostedTrees) -> list[float | None]:
    """Mean held-out AUC after every round."""
    return [boosting.mean_auc(r) for r in model.curve]


def boosting_cv(spark: SparkSession, root: str) -> DataFrame:
    """Mean 5-fold AUC after every boosting round (depth 6), with the best round marked."""
    models = boosting.train(_cv_rows(spark, root), GBT_FEATURES, [Settings(rounds=300, depth=6)], range(5), fold="fold", patience=50)[0]
    curve = auc_curve(models[0])
    best = boosting.first_best(curve)
    return spark.createDataFrame([(i + 1, v, i == best) for i, v in enumerate(curve)], "round int, mean_auc double, is_best boolean")


def sweep(spark: SparkSession, data: DataFrame, features: list[str], depths, max_rounds: int = 300,
          patience: int = 50, key: str = "entity") -> tuple[DataFrame, str]:
    """Boosting CV for each depth, all in one run, and the folder of the first best refit on all rows at its best round."""
    variants = [Settings(rounds=max_rounds, depth=d) for d in depths]
    binned = boosting.store_binned(data, features, variants, key, "fold")
    curves = [auc_curve(models[0]) for models in boosting.train(binned, features, variants, range(5), patience=patience)]
    rounds = [boosting.first_best(curve) for curve in curves]
    aucs = [curve[r] for curve, r in zip(curves, rounds)]
    best = boosting.first_best(aucs)
    table = spark.createDataFrame([(int(d), r + 1, v, i == best) for i, (d, r, v) in enumerate(zip(depths, rounds, aucs))],
                                  "max_depth int, best_round int, cv_auc double, is_best boolean")
    refit = boosting.train(binned, features, [Settings(rounds=rounds[best] + 1, depth=depths[best])])[0][0]
    return table, refit.save(spark, fresh_dir(spark, "sweep_refit"))


def boosting_param_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Boosting CV for max_depth 3, 4 and 6; the best refit on all training rows and saved."""
    return sweep(spark, _cv_rows(spark, root), GBT_FEATURES, (3, 4, 6))[0]
