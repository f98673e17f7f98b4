"""Jobs over the monthly account panel (``account_months``) and its snapshots.

Each account's rows are ranked newest first (month descending with missing
months last, then delivery time descending) and rolled up over its newest 12,
6 and 3 rows.  The placeholder entity is an ordinary key here; the ranking's
group limit keeps its many rows from reaching a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import codes as C
from riskfold.functions import dates as D
from riskfold.functions.numeric import nan_to_null
from riskfold.operators import panel, prepare
from riskfold.operators.panel import Variable
from riskfold.operators.profile import value_label_crosstab
from riskfold.operators.woe import add_iv, add_woe
from riskfold.plans.common import table
from riskfold.session import work_dir
from riskfold.sources.store import stored_or_compute
from riskfold.sources.tables import table_path

PANEL_AS_OF = "2019-06-01"
SNAPSHOT_AS_OF = "2019-08-01"


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "account_months")


def _per_window(rollup: DataFrame, stats: list[str], windows=panel.WINDOWS, keys=("entity",)) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("window"), *[F.col(f"{s}_{n}").alias(s) for s in stats])
                      for n in windows])
    out = rollup.select(*keys, "variable", F.explode(cells).alias("w"))
    return out.select(*keys, F.col("w.window").cast("int").alias("window"), "variable",
                      *[F.col(f"w.{s}").alias(s) for s in stats])


def null_preserving_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of cash_amt per entity: NULL when no row has a value, with the count of values."""
    x = nan_to_null("cash_amt")
    return _panel(spark, root).groupBy("entity").agg(F.sum(x).alias("cash_sum"),
                                                     F.count(x).alias("n_values"))


ADDITIVE = ["spend_amt", "spend_cnt", "repay_amt", "repay_cnt", "cash_amt", "cash_cnt", "transfer_amt",
            "transfer_cnt", "fee_amt", "inquiry_cnt", "reward_pts"]
PEAK = ["max_balance", "max_single_spend", "utilization_peak"]
FLAGS = ["overdue_flag", "cash_overdue_flag"]


def rollup_additive(spark: SparkSession, root: str) -> DataFrame:
    """avg, max, min (3 places) and sum of the additive variables over the newest 3, 6, 12 rows."""
    r = panel.window_rollup(_panel(spark, root), [Variable(v, "additive", F.col(v)) for v in ADDITIVE])
    return _per_window(r, ["avg", "max", "min", "sum"])


def rollup_peak(spark: SparkSession, root: str) -> DataFrame:
    """avg, max and min (3 places) of the peak variables over the newest 3, 6, 12 rows."""
    r = panel.window_rollup(_panel(spark, root), [Variable(v, "peak", F.col(v)) for v in PEAK])
    return _per_window(r, ["avg", "max", "min"])


def rollup_flag(spark: SparkSession, root: str) -> DataFrame:
    """Ever-overdue (max of the flag) over the newest 3, 6, 12 rows."""
    r = panel.window_rollup(_panel(spark, root), [Variable(v, "flag", F.col(v)) for v in FLAGS])
    out = _per_window(r, ["max"])
    return out.select("entity", "window", "variable", F.col("max").cast("int").alias("ever"))


def rollup_first_last(spark: SparkSession, root: str) -> DataFrame:
    """Newest and oldest non-missing value of one-off variables over the newest 3, 6, 12 rows."""
    variables = [Variable(v, "one_off", F.col(v)) for v in
                 ["open_month", "last_repay_month", "card_level", "city_tier"]]
    variables.append(Variable("repay_status", "one_off", _encode("repay_status")))
    r = panel.window_rollup(_panel(spark, root), variables)
    return _per_window(r, ["first", "last"])


def recent_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest three rows of each entity with their rank."""
    r = panel.recent_rows(_panel(spark, root), ["entity"], 3)
    return r.select("entity", F.col("rn").cast("int"), "month", "loaded_at", "spend_amt", "balance_now", "label")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's newest row, unchanged."""
    return panel.latest_snapshot(_panel(spark, root))


def sort_panel(spark: SparkSession, root: str) -> DataFrame:
    """All rows in (entity asc, month desc nulls last, loaded_at desc) order with their position."""
    df = _panel(spark, root).select("entity", "month", "loaded_at")
    return panel.sort_panel(df).select("seq", "entity", "month", "loaded_at")


def days_since_month(spark: SparkSession, root: str) -> DataFrame:
    """Days from the 1st of month, open_month and last_repay_month to 2019-06-01."""
    df = _panel(spark, root)
    return df.select("entity", "month", *[days_since_month_col(c) for c in
                                          ["month", "open_month", "last_repay_month"]])


def days_since_month_col(c: str, as_of: str = PANEL_AS_OF):
    return D.days_since_month(c, as_of).alias(f"{c}_days")


def encode_overdue_status(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct repay_status with its ordinal code and row count."""
    df = _panel(spark, root)
    return df.groupBy("repay_status").agg(F.count(F.lit(1)).alias("n")).select(
        "repay_status", _encode("repay_status").alias("code"), "n")


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """0.0 for missing doubles and the as-of month 201906 for a missing month."""
    df = _panel(spark, root)
    fills = {f.name: 0.0 for f in df.schema.fields if f.dataType.typeName() == "double"}
    fills["month"] = 201906
    return prepare.fill_missing(df, fills)


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with label 0 or 1, a month, and cash_amt NULL or non-negative."""
    return prepare.filter_rows(_panel(spark, root))


def catalog_variables(spark: SparkSession, root: str, as_of: str = PANEL_AS_OF,
                      include=None, days=None) -> list[Variable]:
    """Roll-up spec from the variable catalog (a fixed table of ~20 rows).

    Additive, peak and flag kinds keep their kind; one-off, status and
    month-valued one-offs are rolled up as first/last (status coded 0-4, months
    as days to ``as_of``); the month column and latest-only variables give
    only their newest value.  ``days`` turns a month column into its value
    where that isn't the days to one fixed day.
    """
    days = days or (lambda name: D.days_since_month(name, as_of))
    cat = table(spark, root, "variable_catalog").where(F.col("source_table") == "account_months")
    rows = sorted(cat.collect(), key=lambda r: r["position"])
    out = []
    for r in rows:
        if include is not None and not include(r):
            continue
        name, kind, family = r["variable"], r["kind"], r["family"]
        expr = F.col(name)
        if kind == "month":
            expr = days(name)
            kind = "one_off" if family == "one_off" else "latest"
        elif kind == "status":
            expr = _encode(name)
            kind = "one_off"
        out.append(Variable(name, kind, expr))
    return out


def _encode(c):
    return C.encode_overdue_status(c)


def with_label(variables: list[Variable], label: str | None = "label", name: str = "label") -> list[Variable]:
    return [*variables, Variable(name, "label", F.col(label))] if label else list(variables)


def build_panel_features(df: DataFrame, variables: list[Variable], keys=("entity",), label: str | None = "label") -> DataFrame:
    """(keys, feature, value) rows of the recent-window roll-up of ``variables``."""
    return panel.recent_features(df, with_label(variables, label), keys)


def build_panel_matrix(df: DataFrame, variables: list[Variable], keys=("entity",), label: str | None = "label",
                       label_name: str = "label", tiebreak=("loaded_at",)) -> DataFrame:
    """The features of :func:`build_panel_features` as one row per key with a column for each."""
    vs = with_label(variables, label, label_name)
    values = panel.recent_values(df, vs, keys, tiebreak=tiebreak)
    return values.select(*keys, *[F.get("values", F.lit(k)).alias(f[0]) for k, f in enumerate(panel.features_of(vs))])


def matrix_rows(matrix: DataFrame, keys=("entity",)) -> DataFrame:
    """(keys, feature, value) rows of a table with a column for each feature."""
    names = [c for c in matrix.columns if c not in keys]
    return panel.feature_rows(matrix, F.array(*names), names, keys)


def _features_params(variables: list[Variable], as_of: str) -> dict:
    return {"windows": list(panel.WINDOWS), "as_of": as_of, "fill": "as_of_month",
            "kinds": [[v.name, v.kind] for v in variables], "order": ["month desc nulls last", "loaded_at desc"]}


def stored_panel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity with a column for each panel feature, reused from the feature store when input and parameters are unchanged."""
    variables = catalog_variables(spark, root)
    params = _features_params(variables, PANEL_AS_OF) | {"layout": "a column for each feature"}
    out, _ = stored_or_compute(spark, f"{work_dir(spark)}/feature_store", "panel_features",
                               [table_path(root, "account_months"), table_path(root, "variable_catalog")],
                               params, lambda: build_panel_matrix(_panel(spark, root), variables))
    return out


def stored_panel_features(spark: SparkSession, root: str) -> DataFrame:
    """(entity, feature, value) rows of :func:`stored_panel_matrix`."""
    return matrix_rows(stored_panel_matrix(spark, root))


def panel_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """219 recent-window features per entity: roll-ups, latest values and the label."""
    return stored_panel_features(spark, root)


def feature_table_reuse(spark: SparkSession, root: str) -> DataFrame:
    """The panel features through the restartable, fingerprinted feature store."""
    return stored_panel_features(spark, root)


def summary_features(spark: SparkSession, root: str) -> DataFrame:
    """Roll-ups of the 20 activity variables (no status, no overdue flags) and the label."""
    keep = lambda r: r["family"] in ("amount", "count", "other", "peak", "one_off", "none") \
        and r["kind"] != "status"
    variables = catalog_variables(spark, root, PANEL_AS_OF, keep)
    return build_panel_features(_panel(spark, root), variables)


def delinquency_features(spark: SparkSession, root: str) -> DataFrame:
    """Roll-ups of repay_status (coded) and the two overdue flags, without the label."""
    keep = lambda r: r["kind"] in ("status", "flag")
    variables = catalog_variables(spark, root, PANEL_AS_OF, keep)
    return build_panel_features(_panel(spark, root), variables, label=None)


def classify_features(spark: SparkSession, root: str) -> DataFrame:
    """Discrete when declared so in the catalog or at most 5 distinct values."""
    cat = table(spark, root, "variable_catalog").where(F.col("source_table") == "account_months")
    rows = sorted(cat.collect(), key=lambda r: r["position"])
    df = _panel(spark, root)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "integer", "long")}
    names = [r["variable"] for r in rows if r["variable"] in numeric or r["kind"] == "status"]
    declared = [r["variable"] for r in rows if r["discrete"]]
    wide = df.select(*[(_encode(n) if n == "repay_status" else F.col(n)).alias(n) for n in names])
    from riskfold.operators.profile import to_long
    long = to_long(wide, names).where(F.col("value").isNotNull())
    nd = long.groupBy("feature", "value").count().groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    spec = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, pos int")
    j = spec.join(nd, "feature", "left")
    n_distinct = F.coalesce("n_distinct", F.lit(0)).cast("long")
    return j.select(F.col("feature").alias("variable"), n_distinct.alias("n_distinct"),
                    (F.col("feature").isin(*declared) | (n_distinct <= 5)).alias("discrete"))


def woe_discrete(spark: SparkSession, root: str) -> DataFrame:
    """WOE, IV part and IV per value of the discrete panel variables, NULL included."""
    names = ["card_level", "city_tier", "overdue_flag", "cash_overdue_flag", "repay_status"]
    df = _panel(spark, root).where(F.col("label").isin(0, 1))
    wide = df.select("label", *[(_encode(n) if n == "repay_status" else F.col(n)).alias(n) for n in names])
    hist = value_label_crosstab(wide, names, "label")
    out = add_iv(add_woe(hist))
    return out.select(F.col("feature").alias("variable"), "value", F.col("good").cast("long"),
                      F.col("bad").cast("long"), "woe", "iv_part", "iv")


# ---------------------------------------------------------------- snapshots

SNAPSHOT_KEYS = ["entity", "obs_month"]
SNAPSHOT_VARIABLES = [("spend_amt", "additive"), ("spend_cnt", "additive"), ("repay_amt", "additive"),
                      ("repay_cnt", "additive"), ("max_balance", "peak"), ("open_month", "one_off"),
                      ("repay_status", "one_off"), ("overdue_flag", "flag")]


def snapshot_variables(as_of: str = SNAPSHOT_AS_OF) -> list[Variable]:
    out = [Variable("month", "latest", D.days_since_month("month", as_of))]
    for name, kind in SNAPSHOT_VARIABLES:
        expr = F.col(name)
        if name == "open_month":
            expr = D.days_since_month(name, as_of)
        elif name == "repay_status":
            expr = _encode(name)
        out.append(Variable(name, kind, expr))
    return out


def stored_snapshot_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per (entity, obs_month) of panel_snapshots: roll-ups per observation point and its grade, stored."""
    snaps = table(spark, root, "panel_snapshots")
    params = {"windows": list(panel.WINDOWS), "as_of": SNAPSHOT_AS_OF, "kinds": SNAPSHOT_VARIABLES,
              "keys": SNAPSHOT_KEYS, "layout": "a column for each feature"}
    out, _ = stored_or_compute(spark, f"{work_dir(spark)}/feature_store", "snapshot_features", [table_path(root, "panel_snapshots")], params,
                               lambda: build_panel_matrix(snaps, snapshot_variables(), SNAPSHOT_KEYS, "grade", "grade", tiebreak=()))
    return out


def snapshot_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Recent-window features per (entity, obs_month) of panel_snapshots, stored."""
    return matrix_rows(stored_snapshot_matrix(spark, root), SNAPSHOT_KEYS)


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    """panel_snapshots with grade turned into a trailing binary label; grades 1, negative and NULL dropped."""
    out = prepare.binarize_label(table(spark, root, "panel_snapshots"))
    return out.select(*[c for c in out.columns if c != "label"], "label")
