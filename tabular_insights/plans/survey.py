"""Survey study: recoding, distribution summaries and group comparisons of income.

``prepare`` keeps the fifteen study variables, turns the negative
missing-value codes into nulls, keeps respondents who answered the seven
coded questions and attaches text labels.  Every other job reads the
prepared rows.  Each statistic is one or two aggregations over them; only
aggregates sized by the number of groups reach Python (for tail
probabilities and critical values).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.coding import cut, recode
from tabular_insights.functions.distributions import normal_quantile_col
from tabular_insights.operators.cleaning import impute_mode
from tabular_insights.operators.describe import (
    box_stats,
    exact_quantiles,
    histogram,
    kernel_density,
    normal_curves,
    quantile_buckets,
    summarize,
    trend_line,
)
from tabular_insights.operators.forests import Forest, binned_columns, cell_of, fit_forest
from tabular_insights.operators.inference import (
    LinearModel,
    anova_oneway,
    correlations,
    gap_decomposition,
    linear_model,
    mean_interval,
    one_sample_t,
    top_code,
    tukey_hsd,
    welch_t,
)
from tabular_insights.operators.sequence import assign_sequence
from tabular_insights.session import ensure_checkpoint_dir
from tabular_insights.sources.tables import read_table

SURVEY = "survey_responses"

# The fifteen study variables, in the order the study lists them.
STUDY_COLUMNS = [
    "income", "gender", "total_incarcerations", "first_incarceration_age", "longest_incarceration",
    "gpa", "teachers_good", "high_school_diploma_chance", "citizenship_status", "urban_rural",
    "race", "hard_drugs_use", "household_net_worth", "job_industry", "marital_status",
]

# Coded questions a respondent must have answered, with their labels (spellings as the study prints them).
CODEBOOK = {
    "race": {1: "Black", 2: "Hispanic", 3: "Mixed", 4: "Non-Black/Non-Hispanic"},
    "gender": {1: "Male", 2: "Female"},
    "teachers_good": {1: "Stongly Agree", 2: "Agree", 3: "Disagree", 4: "Strongly Disagree"},
    "citizenship_status": {1: "Born in US", 2: "Not Born in US", 3: "Dont know"},
    "urban_rural": {0: "Rural", 1: "Urban", 2: "Unknown"},
    "hard_drugs_use": {0: "No", 1: "Yes"},
    "marital_status": {0: "Never Married", 1: "Married", 2: "Seperated", 3: "Divorced", 4: "Widowed"},
}

CODED_COLUMNS = list(CODEBOOK)
LABEL_COLUMNS = [f"{c}_group" for c in CODED_COLUMNS] + ["gpa_band"]

GPA_HIGH = "3.00 GPA or Higher"
GPA_LOW = "Less than 3.00 GPA"

# Household net worth bands (right-closed upper bounds) and their labels.
NET_WORTH_UPPERS = [0, 10000, 50000, 100000, 500000]
NET_WORTH_LABELS = ["Negative", "0-10k", "10k-50k", "50k-100k", "100k-500k", "500k+"]


def nullify_negative(c: str) -> Column:
    """A negative survey code means a missing answer."""
    return F.when(F.col(c) >= 0, F.col(c)).alias(c)


def prepare(survey: DataFrame) -> DataFrame:
    """Study variables with missing codes nulled, complete coded answers, labels attached."""
    cleaned = survey.select("respondent_id", *[nullify_negative(c) for c in STUDY_COLUMNS])
    kept = cleaned.dropna(subset=CODED_COLUMNS)
    labels = [recode(c, CODEBOOK[c]).alias(f"{c}_group") for c in CODED_COLUMNS]
    gpa_band = F.when(F.col("gpa") >= 300, GPA_HIGH).when(F.col("gpa") < 16, GPA_LOW).alias("gpa_band")
    return kept.select("respondent_id", *STUDY_COLUMNS, *labels, gpa_band)


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(read_table(spark, tables_dir, SURVEY))


def prepare_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared respondents: study variables, nulled missing codes, labels."""
    return prepared(spark, tables_dir)


def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, quartiles, median, mean, max and missing count of each study variable."""
    return summarize(prepared(spark, tables_dir), STUDY_COLUMNS)


def income_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean income per race group, with respondent and income counts."""
    return prepared(spark, tables_dir).groupBy("race_group").agg(
        F.avg("income").alias("mean_income"),
        F.count(F.lit(1)).cast("long").alias("respondents"),
        F.count("income").cast("long").alias("with_income"),
    )


BREAKDOWN_FACTORS = [
    "gender_group", "teachers_good_group", "urban_rural_group", "marital_status_group",
    "hard_drugs_use_group", "citizenship_status_group", "total_incarcerations",
]


def income_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean income for race crossed with each studied factor, in one aggregation.

    Each respondent is stacked once per factor as (factor, level) so all seven
    breakdowns share a single shuffle.
    """
    df = prepared(spark, tables_dir)
    stacked = df.select(
        "race_group", "income",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
            for f in BREAKDOWN_FACTORS
        ])),
    )
    return stacked.groupBy("factor", "race_group", "level").agg(
        F.avg("income").alias("mean_income"),
        F.count(F.lit(1)).cast("long").alias("respondents"),
    ).select("factor", "race_group", "level", "mean_income", "respondents")


def income_stats_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, SD, quartiles and mean +/- SD of income per race group."""
    df = prepared(spark, tables_dir)
    q = exact_quantiles(df, "income", ["race_group"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    moments = df.groupBy("race_group").agg(
        F.count("income").cast("long").alias("n"),
        F.avg("income").alias("mean"),
        F.stddev_samp("income").alias("sd"),
    )
    out = moments.join(q, on="race_group", how="left")
    return out.select(
        "race_group", "n", "mean", "median", "sd", "q1", "q3",
        (F.col("mean") - F.col("sd")).alias("mean_minus_sd"),
        (F.col("mean") + F.col("sd")).alias("mean_plus_sd"),
    )


def income_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of income per race group."""
    return box_stats(prepared(spark, tables_dir), "income", "race_group")


def income_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of income with counts and densities."""
    return histogram(prepared(spark, tables_dir), "income", bins=30)


def income_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of income per race group on 512 points."""
    return kernel_density(prepared(spark, tables_dir), "income", "race_group", points=512)


def income_normal_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal curves from each race group's income mean and SD."""
    return normal_curves(prepared(spark, tables_dir), "income", "race_group", points=101)


def income_trend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares lines behind the scatter plots, pooled and per race group."""
    df = prepared(spark, tables_dir)
    lines = [
        trend_line(df, "household_net_worth", "income", None, "race_group"),
        trend_line(df, "household_net_worth", "income", "race_group", "race_group"),
        trend_line(df, "total_incarcerations", "income", "race_group", "race_group"),
        trend_line(df, "income", "household_net_worth", None, "race_group"),
    ]
    out = lines[0]
    for line in lines[1:]:
        out = out.unionByName(line)
    return out


def survey_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per label of each coded variable, with shares of all respondents."""
    df = prepared(spark, tables_dir)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("label")) for c in LABEL_COLUMNS
    ])))
    counts = stacked.groupBy("variable", "label").agg(F.count(F.lit(1)).cast("long").alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("variable"))
    return counts.select("variable", "label", "respondents", (F.col("respondents") / total).alias("share"))


def net_worth_shares_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each net worth band within each race group."""
    df = prepared(spark, tables_dir).select(
        "race_group", cut("household_net_worth", NET_WORTH_UPPERS, NET_WORTH_LABELS).alias("net_worth_band"))
    counts = df.groupBy("race_group", "net_worth_band").agg(F.count(F.lit(1)).cast("long").alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("race_group"))
    return counts.select("race_group", "net_worth_band", "respondents", (F.col("respondents") / total).alias("share"))


def income_mean_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% t interval for mean income per race group."""
    return mean_interval(prepared(spark, tables_dir), "income", "race_group", level=0.95)


def income_anova_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of income across race codes at the 5% level."""
    return anova_oneway(prepared(spark, tables_dir), "income", "race", alpha=0.05)


def income_tukey_hsd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey HSD intervals and adjusted p-values for every pair of race codes."""
    return tukey_hsd(prepared(spark, tables_dir), "income", "race", level=0.95, names=("race_a", "race_b"))


def diploma_chance_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sample t test (mean 0) and 95% interval of the stated diploma chance."""
    return one_sample_t(prepared(spark, tables_dir), "high_school_diploma_chance", mu=0.0, level=0.95)


def diploma_chance_gender_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch two-sample t test of the diploma chance, male against female."""
    return welch_t(prepared(spark, tables_dir), "high_school_diploma_chance", "gender", 1, 2, level=0.95)


def survey_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of every pair of study variables over pairwise-complete rows."""
    return correlations(prepared(spark, tables_dir), STUDY_COLUMNS)


def incarceration_rate_by_income_quintile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share ever incarcerated, by race group and income quintile."""
    df = quantile_buckets(prepared(spark, tables_dir), "income", ["respondent_id"], 5, "quintile")
    ever = F.when(F.col("total_incarcerations").isNotNull(), (F.col("total_incarcerations") > 0).cast("double"))
    return df.groupBy("race_group", "quintile").agg(
        F.count(F.lit(1)).cast("long").alias("respondents"),
        F.avg(ever).alias("rate"),
    )


def income_top_coding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income with the top 2% replaced by their mean."""
    coded = top_code(prepared(spark, tables_dir), "income", share=0.02, name="income_top_coded")
    return coded.select("respondent_id", "income", "income_top_coded")


def survey_mode_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every respondent with missing coded answers filled by the column's mode."""
    survey = read_table(spark, tables_dir, SURVEY)
    cleaned = survey.select("respondent_id", *[nullify_negative(c) for c in CODED_COLUMNS])
    return impute_mode(cleaned, CODED_COLUMNS)


def survey_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each negative missing-value code occurs in each survey column."""
    survey = read_table(spark, tables_dir, SURVEY)
    columns = [c for c in survey.columns if c != "respondent_id"]
    stacked = survey.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])))
    # Non-negative values share one null code so every column's total is counted in the same pass.
    counts = stacked.groupBy("column_name", F.when(F.col("value") < 0, F.col("value")).alias("code")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    respondents = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "code", "rows", (F.col("rows") / respondents).alias("share")).where(
        F.col("code").isNotNull())


APPROX_PERCENTILES = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def approx_income_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate income percentiles per race group (rank error at most n / accuracy)."""
    df = prepared(spark, tables_dir).where(F.col("income").isNotNull())
    agg = df.groupBy("race_group").agg(
        F.percentile_approx("income", APPROX_PERCENTILES, accuracy).alias("values"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    return agg.select(
        "race_group",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PERCENTILES]).alias("p"), F.col("values").alias("value"))),
        "n",
    ).select("race_group", "p", "value", "n")


# --------------------------------------------------------------------------
# Income regression
# --------------------------------------------------------------------------

HIGHEST_EARNING_RACE = 4

MODEL_COLUMNS = ["income", "race", "gpa_band", "total_incarcerations", "household_net_worth", "urban_rural", "gender"]


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared respondents with every model variable present."""
    return prepared(spark, tables_dir).dropna(subset=MODEL_COLUMNS)


def _shared_terms() -> dict[str, Column]:
    return {
        "gpa_band_low": (F.col("gpa_band") == GPA_LOW).cast("double"),
        "total_incarcerations": F.col("total_incarcerations"),
        "household_net_worth": F.col("household_net_worth"),
        "urban_rural": F.col("urban_rural"),
        "gender": F.col("gender"),
    }


def race_categorical_terms() -> dict[str, Column]:
    """Design with race as indicators against race 1."""
    race = {f"race_{k}": (F.col("race") == k).cast("double") for k in (2, 3, 4)}
    return {**race, **_shared_terms()}


def race_numeric_terms() -> dict[str, Column]:
    """Design with race as one numeric code."""
    return {"race": F.col("race"), **_shared_terms()}


def _coefficients_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(
        model.coefficients(), "term string, estimate double, std_error double, t_value double, p_value double")


def income_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS coefficients of income on race (categorical) and the other predictors."""
    return _coefficients_frame(spark, linear_model(model_rows(spark, tables_dir), "income", race_categorical_terms()))


def income_regression_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS coefficients of income with race as one numeric code."""
    return _coefficients_frame(spark, linear_model(model_rows(spark, tables_dir), "income", race_numeric_terms()))


def income_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared, adjusted R-squared, residual SE and F test of both income models."""
    rows = model_rows(spark, tables_dir)
    out = []
    for name, terms in (("race_numeric", race_numeric_terms()), ("race_categorical", race_categorical_terms())):
        s = linear_model(rows, "income", terms).fit_stats()
        out.append((name, s["n"], s["p"], s["r2"], s["adj_r2"], s["residual_se"],
                    _nan_none(s["f_value"]), _nan_none(s["f_p_value"])))
    return spark.createDataFrame(out, (
        "model string, n bigint, p int, r2 double, adj_r2 double, residual_se double, "
        "f_value double, f_p_value double"))


def _nan_none(x):
    return None if x is None or x != x else x


def income_gap_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each race group's income gap to the highest-earning group the studied factors explain."""
    rows = gap_decomposition(model_rows(spark, tables_dir), "income", _shared_terms(), "race", HIGHEST_EARNING_RACE)
    return spark.createDataFrame(rows, "race int, term string, amount double")


def regression_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted values, residuals, leverage and Cook's distance per respondent of the income model."""
    rows = model_rows(spark, tables_dir)
    model = linear_model(rows, "income", race_categorical_terms())
    s = math.sqrt(model.sigma2)
    fitted = model.fitted()
    residual = F.col("income") - F.col("fitted")
    h = F.col("leverage")
    r = F.col("residual") / (F.lit(s) * F.sqrt(F.lit(1.0) - h))
    return (
        rows.select("respondent_id", "income", fitted.alias("fitted"), model.leverage().alias("leverage"))
        .withColumn("residual", residual)
        .withColumn("std_residual", r)
        .select(
            "respondent_id", "fitted", "residual", "std_residual",
            F.sqrt(F.abs(F.col("std_residual"))).alias("sqrt_abs_std_residual"),
            "leverage",
            (F.col("std_residual") ** 2 * h / (F.lit(model.p) * (F.lit(1.0) - h))).alias("cooks_distance"),
        )
    )


def residual_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted residuals of the income model against standard normal quantiles."""
    rows = model_rows(spark, tables_dir)
    model = linear_model(rows, "income", race_categorical_terms())
    resid = rows.select("respondent_id", (F.col("income") - model.fitted()).alias("residual"))
    ranked = assign_sequence(resid, [F.col("residual").asc(), F.col("respondent_id").asc()], "rank")
    n = model.n
    a = 3.0 / 8.0 if n <= 10 else 0.5
    prob = (F.col("rank") - F.lit(a)) / F.lit(n + 1 - 2 * a)
    return ranked.select("respondent_id", "rank", "residual", normal_quantile_col(prob).alias("theoretical"))


# --------------------------------------------------------------------------
# Forest importances
# --------------------------------------------------------------------------

FOREST_PREDICTORS = ["race", "gender", "gpa_band", "total_incarcerations", "household_net_worth", "urban_rural"]
CATEGORICAL_PREDICTORS = ["race", "gender", "gpa_band"]


def _forest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondent (``key``), income (``target``) and the bin of each predictor, stored once."""
    rows = model_rows(spark, tables_dir)
    numbers = [c for c in FOREST_PREDICTORS if c not in CATEGORICAL_PREDICTORS]
    bins = binned_columns(rows, numbers, CATEGORICAL_PREDICTORS)
    ensure_checkpoint_dir(spark)
    return rows.select(F.col("respondent_id").alias("key"), F.col("income").cast("double").alias("target"), *[bins[c].alias(c) for c in FOREST_PREDICTORS]).checkpoint()


def _income_forest(rows: DataFrame, asked: np.ndarray, seed: int = 42) -> Forest:
    """500 trees of income: a third of the predictors tried per split, node size 5."""
    kinds = [c in CATEGORICAL_PREDICTORS for c in FOREST_PREDICTORS]
    return fit_forest(rows.select("key", "target", cell_of(FOREST_PREDICTORS).alias("cell")), kinds, asked, seed=seed)


def income_forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each predictor in the income forest, as shares summing to 1."""
    importances = _income_forest(_forest_rows(spark, tables_dir), np.zeros(0, np.int64)).importance.tolist()
    order = sorted(range(len(importances)), key=lambda i: (-importances[i], FOREST_PREDICTORS[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(FOREST_PREDICTORS[i], float(importances[i]), rank[i]) for i in range(len(importances))]
    return spark.createDataFrame(rows, "predictor string, importance double, rank int")


def income_permutation_importance(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Rise in held-out mean squared error when each predictor's values are shuffled.

    The forest trains on three quarters of the complete cases (a hash split of
    respondent ids) and is scored on the rest.  A predictor is shuffled by
    pairing the held-out rows in id order with the same rows in a seeded hash
    order, both ranks from distributed sorts.  Rows of one cell get one prediction,
    so their errors follow from their number and the sums of their incomes.
    """
    rows = _forest_rows(spark, tables_dir)
    held_out = (F.abs(F.xxhash64(F.lit(seed), F.col("key"))) % 4) == 0
    test = rows.where(held_out)
    by_id = assign_sequence(test, [F.col("key").asc()], "__pos")

    def cells(df: DataFrame, shuffled: str | None) -> DataFrame:
        y = F.col("target")
        return df.groupBy(F.lit(shuffled).alias("shuffled"), cell_of(FOREST_PREDICTORS).alias("cell")).agg(
            F.count(y).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("variance"))

    judged = cells(test, None)
    for p in FOREST_PREDICTORS:
        shuffled = assign_sequence(
            test.select(F.col(p).alias("__donor"), "key"),
            [F.xxhash64(F.lit(seed), F.lit(p), F.col("key")).asc(), F.col("key").asc()],
            "__pos",
        ).select("__pos", "__donor")
        permuted = by_id.join(shuffled, "__pos").withColumn(p, F.col("__donor")).drop("__donor", "__pos")
        judged = judged.unionByName(cells(permuted, p))
    # One row per predictor and cell, however many respondents there are.
    found = judged.toPandas()
    asked, at = np.unique(found["cell"].to_numpy(np.int64), return_inverse=True)
    predicted = _income_forest(rows.where(~held_out), asked, seed).values[at]
    found["error"] = found["n"] * (found["variance"] + (found["mean"] - predicted) ** 2)
    sums = found.groupby(found["shuffled"].fillna(""))[["error", "n"]].sum()
    mse = (sums["error"] / sums["n"]).to_dict()
    out = [(p, mse.get(""), mse.get(p)) for p in FOREST_PREDICTORS]
    increases = [(p, b, m, m - b) for p, b, m in out]
    order = sorted(range(len(increases)), key=lambda i: (-increases[i][3], increases[i][0]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows_out = [(*increases[i], rank[i]) for i in range(len(increases))]
    return spark.createDataFrame(
        rows_out, "predictor string, baseline_mse double, permuted_mse double, mse_increase double, rank int")
