"""Reference SQL (DuckDB dialect) for the stand-in score metrics of the classifier data."""

_SCORED = """
scored AS (
    SELECT os, CASE WHEN classification = 'malware' THEN 1 ELSE 0 END AS label,
           round(nvcsw / (nvcsw + 10000), 2) AS score
    FROM process_counters WHERE nvcsw IS NOT NULL
)"""

_COUNTS = """COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
       COUNT(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       COUNT(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
       COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn"""

THRESHOLD_METRICS_SQL = "WITH" + _SCORED + f""",
c AS (
    SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS os, {_COUNTS} FROM scored
    UNION ALL
    SELECT 'os', os, {_COUNTS} FROM scored GROUP BY os
)
SELECT scope, os, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c"""

ROC_CURVE_POINTS_SQL = "WITH" + _SCORED + """,
c AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY score),
t AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT score, CASE WHEN n > 0 THEN SUM(neg) OVER w / n END, CASE WHEN p > 0 THEN SUM(pos) OVER w / p END
FROM c, t WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _auc(group: str, scope: str) -> str:
    part = f"PARTITION BY {group}" if group else ""
    os_col = group if group else "CAST(NULL AS VARCHAR)"
    grp = f"GROUP BY {group}" if group else ""
    return f"""SELECT '{scope}' AS scope, {os_col} AS os, CAST(SUM(pos) AS BIGINT) AS positives,
       CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(neg * (above + 0.5 * pos)) / (SUM(pos) * SUM(neg)) END AS auc
FROM (SELECT *, COALESCE(SUM(pos) OVER ({part} ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
      FROM (SELECT {group + ',' if group else ''} score, COUNT(*) FILTER (WHERE label = 1) AS pos,
                   COUNT(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY {group + ',' if group else ''} score))
{grp}"""


ROC_AUC_SQL = "WITH" + _SCORED + " " + _auc("", "all") + " UNION ALL " + _auc("os", "os")
