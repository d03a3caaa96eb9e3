"""Reference SQL (DuckDB dialect) stating what the survey queries return.

Queries whose answer needs a tail probability, a critical value or a matrix
inverse (intervals, tests, regression) have no entry here; their tests use
known answers and invariants instead.
"""

from tabular_insights.plans.survey import (
    BREAKDOWN_FACTORS,
    CODEBOOK,
    GPA_HIGH,
    GPA_LOW,
    LABEL_COLUMNS,
    NET_WORTH_LABELS,
    NET_WORTH_UPPERS,
    STUDY_COLUMNS,
)


def _label(c: str) -> str:
    cases = " ".join(f"WHEN {c} = {code} THEN '{label}'" for code, label in CODEBOOK[c].items())
    return f"CASE WHEN {c} IS NULL THEN NULL {cases} ELSE 'Other' END AS {c}_group"


_PREPARED = f"""
cleaned AS (
    SELECT respondent_id, {', '.join(f'CASE WHEN {c} >= 0 THEN {c} END AS {c}' for c in STUDY_COLUMNS)}
    FROM survey_responses
),
prepared AS (
    SELECT *, {', '.join(_label(c) for c in CODEBOOK)},
           CASE WHEN gpa >= 300 THEN '{GPA_HIGH}' WHEN gpa < 16 THEN '{GPA_LOW}' END AS gpa_band
    FROM cleaned
    WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CODEBOOK)}
)"""

PREPARE_SURVEY_SQL = "WITH" + _PREPARED + " SELECT * FROM prepared"

SURVEY_SUMMARY_SQL = "WITH" + _PREPARED + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, AVG({c}) AS mean,
       quantile_cont({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS missing FROM prepared"""
    for c in STUDY_COLUMNS
)

INCOME_BY_RACE_SQL = "WITH" + _PREPARED + """
SELECT race_group, AVG(income) AS mean_income, COUNT(*) AS respondents, COUNT(income) AS with_income
FROM prepared GROUP BY race_group"""

INCOME_BREAKDOWNS_SQL = "WITH" + _PREPARED + " " + " UNION ALL ".join(
    f"""SELECT '{f}' AS factor, race_group, CAST({f} AS VARCHAR) AS level, AVG(income) AS mean_income,
       COUNT(*) AS respondents FROM prepared GROUP BY race_group, {f}"""
    for f in BREAKDOWN_FACTORS
)

INCOME_STATS_BY_RACE_SQL = "WITH" + _PREPARED + """
SELECT race_group, COUNT(income) AS n, AVG(income) AS mean, quantile_cont(income, 0.5) AS median,
       stddev_samp(income) AS sd, quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.75) AS q3,
       AVG(income) - stddev_samp(income) AS mean_minus_sd, AVG(income) + stddev_samp(income) AS mean_plus_sd
FROM prepared GROUP BY race_group"""

INCOME_BOX_STATS_SQL = "WITH" + _PREPARED + """,
q AS (
    SELECT race_group, COUNT(income) AS n, quantile_cont(income, 0.25) AS q1,
           quantile_cont(income, 0.5) AS median, quantile_cont(income, 0.75) AS q3
    FROM prepared WHERE income IS NOT NULL GROUP BY race_group
)
SELECT q.race_group, n, q1, median, q3,
       MIN(income) FILTER (WHERE income >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(income) FILTER (WHERE income <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE income < q1 - 1.5 * (q3 - q1) OR income > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN prepared p ON p.race_group = q.race_group AND p.income IS NOT NULL
GROUP BY q.race_group, n, q1, median, q3"""

INCOME_HISTOGRAM_SQL = "WITH" + _PREPARED + """,
s AS (SELECT MIN(income) AS m, MAX(income) AS mx, COUNT(income) AS n,
             (MAX(income) - MIN(income)) / 29.0 AS w FROM prepared),
b AS (
    SELECT LEAST(GREATEST(CAST(ceil((income - m) / w - 0.5) AS INTEGER), 0), 29) AS bin, COUNT(*) AS c
    FROM prepared, s WHERE income IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, m + (g.bin - 0.5) * w AS lower, m + (g.bin + 0.5) * w AS upper,
       COALESCE(c, 0) AS count, COALESCE(c, 0) / (n * w) AS density
FROM (SELECT range AS bin FROM range(30)) g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
ORDER BY bin"""

INCOME_NORMAL_CURVES_SQL = "WITH" + _PREPARED + """,
s AS (SELECT race_group, AVG(income) AS mean, stddev_samp(income) AS sd
      FROM prepared WHERE income IS NOT NULL GROUP BY race_group HAVING COUNT(*) >= 2 AND stddev_samp(income) > 0)
SELECT race_group, CAST(k AS INTEGER) AS point, mean + sd * (-4 + 0.08 * k) AS x,
       exp(-((-4 + 0.08 * k) ^ 2) / 2) / (sd * sqrt(2 * pi())) AS density
FROM s, (SELECT range AS k FROM range(101))"""


def _line(x: str, y: str, by: str | None) -> str:
    group = "race_group" if by else "CAST(NULL AS VARCHAR)"
    tail = f"GROUP BY {by}" if by else ""
    return f"""SELECT '{x}' AS x_column, '{y}' AS y_column, {group} AS race_group, COUNT(*) AS n,
       CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_slope({y}, {x}) END AS slope,
       CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept,
       CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_r2({y}, {x}) END AS r2
FROM prepared WHERE {x} IS NOT NULL AND {y} IS NOT NULL {tail}"""


INCOME_TREND_LINES_SQL = "WITH" + _PREPARED + " " + " UNION ALL ".join([
    _line("household_net_worth", "income", None),
    _line("household_net_worth", "income", "race_group"),
    _line("total_incarcerations", "income", "race_group"),
    _line("income", "household_net_worth", None),
])

SURVEY_FREQUENCIES_SQL = "WITH" + _PREPARED + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS variable, {c} AS label, COUNT(*) AS respondents,
       COUNT(*) / (SELECT COUNT(*) FROM prepared) AS share FROM prepared GROUP BY {c}"""
    for c in LABEL_COLUMNS
)

_BAND_CASES = " ".join(
    f"WHEN household_net_worth <= {u} THEN '{lab}'" for u, lab in zip(NET_WORTH_UPPERS, NET_WORTH_LABELS))

NET_WORTH_SHARES_BY_RACE_SQL = "WITH" + _PREPARED + f""",
banded AS (SELECT race_group, CASE WHEN household_net_worth IS NULL THEN NULL {_BAND_CASES}
                                   ELSE '{NET_WORTH_LABELS[-1]}' END AS net_worth_band FROM prepared)
SELECT race_group, net_worth_band, COUNT(*) AS respondents,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY race_group) AS share
FROM banded GROUP BY race_group, net_worth_band"""

INCARCERATION_RATE_BY_INCOME_QUINTILE_SQL = "WITH" + _PREPARED + """,
q AS (
    SELECT *, CASE WHEN income IS NOT NULL THEN
              CAST(ntile(5) OVER (PARTITION BY income IS NOT NULL ORDER BY income, respondent_id) AS INTEGER) END
              AS quintile
    FROM prepared
)
SELECT race_group, quintile, COUNT(*) AS respondents,
       AVG(CASE WHEN total_incarcerations IS NOT NULL THEN CAST(total_incarcerations > 0 AS DOUBLE) END) AS rate
FROM q GROUP BY race_group, quintile"""

INCOME_TOP_CODING_SQL = "WITH" + _PREPARED + """,
c AS (SELECT quantile_cont(income, 0.98) AS cutoff FROM prepared),
t AS (SELECT AVG(income) AS top_mean FROM prepared, c WHERE income > cutoff)
SELECT respondent_id, income, CASE WHEN income > cutoff THEN top_mean ELSE income END AS income_top_coded
FROM prepared, c, t"""

_CODED = list(CODEBOOK)

SURVEY_MODE_IMPUTATION_SQL = f"""
WITH cleaned AS (
    SELECT respondent_id, {', '.join(f'CASE WHEN {c} >= 0 THEN {c} END AS {c}' for c in _CODED)}
    FROM survey_responses
)
SELECT respondent_id, {', '.join(
    f'COALESCE({c}, (SELECT {c} FROM cleaned WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1)) AS {c}'
    for c in _CODED)}
FROM cleaned"""

_ALL_SURVEY_COLUMNS = [
    "gpa", "total_incarcerations", "first_incarceration_age", "longest_incarceration", "teachers_good",
    "high_school_diploma_chance", "gender", "birth_month", "birth_year", "age_at_start", "citizenship_status",
    "enroll_status", "household_net_worth", "urban_rural", "race", "hard_drugs_use", "household_size",
    "job_industry", "marital_status", "income",
]

SURVEY_MISSING_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS code, COUNT(*) AS rows,
       COUNT(*) / (SELECT COUNT(*) FROM survey_responses) AS share
FROM survey_responses WHERE {c} < 0 GROUP BY {c}"""
    for c in _ALL_SURVEY_COLUMNS
)

SURVEY_CORRELATIONS_SQL = "WITH" + _PREPARED + " " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b}) AS n,
       CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
            THEN GREATEST(-1.0, LEAST(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END AS r
FROM prepared"""
    for i, a in enumerate(STUDY_COLUMNS) for b in STUDY_COLUMNS[:i]
)

INCOME_ANOVA_SUMS_SQL = "WITH" + _PREPARED + """,
g AS (SELECT race, COUNT(*) AS n, AVG(income) AS m, var_samp(income) AS v
      FROM prepared WHERE income IS NOT NULL GROUP BY race),
t AS (SELECT SUM(n * m) / SUM(n) AS grand, SUM(n) AS total, COUNT(*) AS k FROM g)
SELECT k - 1 AS df_between, total - k AS df_within,
       SUM(n * (m - grand) ^ 2) AS ss_between, SUM(COALESCE((n - 1) * v, 0)) AS ss_within
FROM g, t GROUP BY k, total"""
