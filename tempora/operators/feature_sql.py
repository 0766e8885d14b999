"""DuckDB SQL of the split, eligibility and backtest queries over clean sales rows.

Used as independent statements of what those Spark operators return; the
``{clean}`` placeholder is the clean-rows query of the sales source.
"""

from __future__ import annotations

from tempora.operators.features import feature_names

_W = "PARTITION BY product_id, store_id ORDER BY date"


def _feature_exprs() -> dict[str, str]:
    out: dict[str, str] = {}
    for k in (1, 2, 3, 7, 14, 30, 90, 365):
        out[f"lag_{k}"] = f"LAG(quantity_sold, {k}) OVER ({_W})"
    for w in (7, 14, 30):
        frame = f"{_W} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING"
        enough = f"COUNT(quantity_sold) OVER ({frame}) >= {max(1, w // 2)}"
        for st, fn in (("mean", "AVG"), ("std", "STDDEV_SAMP"), ("min", "MIN"), ("max", "MAX")):
            out[f"rolling_{w}d_{st}"] = f"CASE WHEN {enough} THEN {fn}(quantity_sold) OVER ({frame}) END"
    f30 = f"{_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"
    total = "COUNT(*) OVER (PARTITION BY product_id, store_id)"
    npos = f"COUNT(CASE WHEN quantity_sold > 0 THEN 1 END) OVER ({f30})"
    out["adi_30d"] = f"CASE WHEN {total} >= 30 THEN CASE WHEN {npos} >= 2 THEN COUNT(*) OVER ({f30}) / {npos} ELSE 1.0 END END"
    mp = f"AVG(CASE WHEN quantity_sold > 0 THEN quantity_sold END) OVER ({f30})"
    vp = f"VAR_POP(CASE WHEN quantity_sold > 0 THEN quantity_sold END) OVER ({f30})"
    out["cv2_30d"] = f"CASE WHEN {total} >= 30 THEN CASE WHEN {npos} >= 2 THEN {vp} / ({mp} * {mp}) ELSE 0.0 END END"
    out["hdd"] = "CASE WHEN temperature IS NOT NULL THEN greatest(0.0, 18.0 - temperature) END"
    out["cdd"] = "CASE WHEN temperature IS NOT NULL THEN greatest(0.0, temperature - 18.0) END"
    t7 = f"{_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    out["temp_range"] = (
        f"CASE WHEN COUNT(temperature) OVER ({t7}) >= 3 THEN MAX(temperature) OVER ({t7}) - MIN(temperature) OVER ({t7}) END"
    )
    for w in (7, 14, 30):
        fr = f"{_W} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW"
        out[f"precip_{w}d_cum"] = (
            f"CASE WHEN COUNT(precipitation) OVER ({fr}) >= {max(1, w // 2)} THEN SUM(precipitation) OVER ({fr}) END"
        )
    return out


def _complete_condition() -> str:
    """Non-null condition over the features that can be missing (calendar never is)."""
    exprs = _feature_exprs()
    return " AND ".join(f"{n} IS NOT NULL" for n in feature_names() if n in exprs) + " AND quantity_sold IS NOT NULL"


FEATURE_ROWS_SQL_TEMPLATE = (
    "WITH s AS ({clean}) SELECT product_id, store_id, date, quantity_sold, "
    + ", ".join(f"{e} AS {n}" for n, e in _feature_exprs().items())
    + " FROM s"
)

TIME_SPLIT_SQL_TEMPLATE = f"""
WITH f AS ({FEATURE_ROWS_SQL_TEMPLATE}),
m AS (SELECT product_id, store_id, date FROM f WHERE {_complete_condition()}),
p AS (SELECT *, ROW_NUMBER() OVER ({_W}) AS position, COUNT(*) OVER (PARTITION BY product_id, store_id) AS n FROM m)
SELECT product_id, store_id, date, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= floor(n * 0.6) THEN 'train' WHEN position <= floor(n * 0.8) THEN 'val' ELSE 'test' END AS split
FROM p
"""

TRAINABLE_SERIES_SQL_TEMPLATE = f"""
WITH f AS ({FEATURE_ROWS_SQL_TEMPLATE}),
c AS (SELECT product_id, store_id, COUNT(*) AS n_raw,
             COUNT(CASE WHEN {_complete_condition()} THEN 1 END) AS n_complete
      FROM f GROUP BY product_id, store_id)
SELECT product_id, store_id, n_raw, n_complete, n_raw >= 365 AND n_complete >= 20 AS eligible,
       CASE WHEN n_raw >= 365 AND n_complete >= 20 THEN NULL WHEN n_raw < 365 THEN 'too_few_rows'
            ELSE 'too_few_features' END AS reason
FROM c
"""

BACKTEST_FOLDS_SQL_TEMPLATE = f"""
WITH s AS ({{clean}}),
p AS (SELECT product_id, store_id, date, ROW_NUMBER() OVER ({_W}) AS pos,
             COUNT(*) OVER (PARTITION BY product_id, store_id) AS n FROM s),
k AS (SELECT * FROM range(1, 6) t(fold)),
f AS (SELECT p.product_id, p.store_id, k.fold, p.n - (5 - k.fold + 1) * 28 AS cutoff
      FROM (SELECT DISTINCT product_id, store_id, n FROM p) p CROSS JOIN k)
SELECT f.product_id, f.store_id, CAST(f.fold AS INTEGER) AS fold, c.date AS cutoff_date, e.date AS test_end_date,
       CAST(f.cutoff AS INTEGER) AS n_train, 28 AS n_test
FROM f JOIN p c ON c.product_id = f.product_id AND c.store_id = f.store_id AND c.pos = f.cutoff
       JOIN p e ON e.product_id = f.product_id AND e.store_id = f.store_id AND e.pos = f.cutoff + 28
WHERE f.cutoff >= 28
"""

BACKTEST_NAIVE_SQL_TEMPLATE = f"""
WITH s AS ({{clean}}),
p AS (SELECT product_id, store_id, date, quantity_sold AS y, ROW_NUMBER() OVER ({_W}) AS pos,
             COUNT(*) OVER (PARTITION BY product_id, store_id) AS n FROM s),
k AS (SELECT * FROM range(1, 6) t(fold)),
f AS (SELECT DISTINCT p.product_id, p.store_id, k.fold, p.n - (5 - k.fold + 1) * 28 AS cutoff
      FROM p CROSS JOIN k),
t AS (SELECT f.product_id, f.store_id, f.fold, f.cutoff, x.pos, x.y, x.pos - f.cutoff AS j
      FROM f JOIN p x ON x.product_id = f.product_id AND x.store_id = f.store_id
       AND x.pos > f.cutoff AND x.pos <= f.cutoff + 28
      WHERE f.cutoff >= 28),
q AS (SELECT t.*, src.y AS pred FROM t JOIN p src ON src.product_id = t.product_id AND src.store_id = t.store_id
       AND src.pos = t.cutoff - least(7, t.cutoff) + ((t.j - 1) % least(7, t.cutoff)) + 1)
SELECT product_id, store_id, CAST(fold AS INTEGER) AS fold, COUNT(*) AS n_pairs, AVG(ABS(y - pred)) AS mae,
       SQRT(AVG((y - pred) * (y - pred))) AS rmse,
       100 * AVG(CASE WHEN ABS(y) > 1e-8 THEN ABS((y - pred) / y) END) AS mape
FROM q WHERE y IS NOT NULL AND pred IS NOT NULL GROUP BY ALL
"""

DEMAND_PATTERNS_SQL_TEMPLATE = """
WITH s AS ({clean}),
g AS (SELECT product_id, store_id, COUNT(*) AS n_rows, COUNT(CASE WHEN quantity_sold > 0 THEN 1 END) AS n_positive,
             AVG(CASE WHEN quantity_sold > 0 THEN quantity_sold END) AS m,
             VAR_POP(CASE WHEN quantity_sold > 0 THEN quantity_sold END) AS v
      FROM s GROUP BY ALL),
c AS (SELECT product_id, store_id, n_rows, n_positive,
             CASE WHEN n_positive > 0 THEN n_rows / n_positive END AS adi,
             CASE WHEN m <> 0 THEN v / (m * m) END AS cv2 FROM g)
SELECT *, CASE WHEN n_positive = 0 THEN 'no_demand'
               WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM c
"""

HOURLY_PRICE_SQL_TEMPLATE = """
WITH f AS ({naive}),
h AS (SELECT f.product_id, f.store_id, f.date, f.predicted, j.j, (f.h - 1) * 24 + j.j AS hour_index
      FROM f CROSS JOIN range(0, 24) j(j) WHERE f.h <= 2),
m AS (SELECT *, round(predicted * (0.6 + 0.4 * (1 + sin(2 * 3.14159 * j / 24))) / 10, 1) AS mw
      FROM h WHERE hour_index < 48)
SELECT product_id, store_id, CAST(hour_index AS INTEGER) AS hour_index,
       CAST(date AS TIMESTAMP) + to_hours(CAST(j AS INTEGER)) AS timestamp, mw,
       CASE WHEN MAX(mw) OVER (PARTITION BY product_id, store_id) > 0
            THEN round(0.08 + 0.27 * mw / MAX(mw) OVER (PARTITION BY product_id, store_id), 4) END AS price
FROM m
"""
