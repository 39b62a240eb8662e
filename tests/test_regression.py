"""The regression fit equals its closed form; saved models score the same."""

from __future__ import annotations

import numpy as np
import pytest

from nubila.operators import regression
from nubila.plans import queries
from nubila.sources.tables import read_table, run_dir
from tests.compare import assert_same_rows, duckdb_rows


def closed_form(pdf):
    """Ridge on standardised features, solved as the fit's normal equations."""
    code = pdf["Condition"].map(
        lambda c: 0 if c in ("SERENO", "SERENO O NUBI NON SIGNIFICATIVE") else 1 if c in ("POCO NUVOLOSO", "NUVOLOSO") else 2
    )
    x = np.column_stack([pdf[m].to_numpy(float) for m in ("Temperature", "Humidity", "Wind", "Visibility", "Pressure")] + [code.to_numpy(float)])
    y = pdf["Output"].to_numpy(float)
    m, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    n = len(y)
    v = z.var(axis=0)
    sigma_y = y.std()
    a = z.T @ z / n + (0.1 / sigma_y) * np.diag(v)
    b = z.T @ (y - y.mean()) / n
    keep = v > 0
    w = np.zeros(len(m))
    w[keep] = np.linalg.solve(a[np.ix_(keep, keep)], b[keep])
    return m, s, w, y.mean()


def training_frame(spark, base):
    rows = read_table(spark, base, "training_rows").toPandas()
    ok = rows["Output"].notna()
    for col in ("Temperature", "Humidity", "Wind", "Visibility", "Pressure"):
        ok &= rows[col].notna() & (rows[col] != -999)
    return rows[ok]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fit_matches_closed_form(spark, request, which):
    base = request.getfixturevalue(which)
    terms = {r["term"]: r for r in queries.train_regression(spark, base).collect()}
    m, s, w, ybar = closed_form(training_frame(spark, base))
    names = ["Temperature", "Humidity", "Wind", "Visibility", "Pressure", "Condition"]
    assert np.allclose([terms[n]["mean"] for n in names], m)
    assert np.allclose([terms[n]["std"] for n in names], s)
    assert np.allclose([terms[n]["coefficient"] for n in names], w, rtol=1e-5, atol=1e-6)
    assert terms["intercept"]["coefficient"] == pytest.approx(ybar)


def test_saved_model_scores_like_its_terms(spark, small_dir):
    path = run_dir(spark, "test_model")
    fitted = regression.fit_pipeline(read_table(spark, small_dir, "training_rows"))
    fitted.write().overwrite().save(path)
    loaded = regression.load_model(path)
    assert loaded == regression.model_from_pipeline(fitted)
    with pytest.raises(FileNotFoundError):
        regression.load_model(path + "-missing")


def test_standardize_matches_sql(spark, small_dir):
    sql = """
    WITH t AS (
        SELECT row_id, CAST(Temperature AS DOUBLE) AS x0, CAST(Humidity AS DOUBLE) AS x1, CAST(Wind AS DOUBLE) AS x2,
               CAST(Visibility AS DOUBLE) AS x3, CAST(Pressure AS DOUBLE) AS x4,
               CAST(CASE WHEN Condition IN ('SERENO', 'SERENO O NUBI NON SIGNIFICATIVE') THEN 0
                         WHEN Condition IN ('POCO NUVOLOSO', 'NUVOLOSO') THEN 1 ELSE 2 END AS DOUBLE) AS x5
        FROM training_rows
        WHERE Output IS NOT NULL AND Temperature <> -999 AND Humidity <> -999 AND Wind <> -999
          AND Visibility <> -999 AND Pressure <> -999
    )
    SELECT row_id, [
        """ + ", ".join(
        f"CASE WHEN stddev_samp(x{i}) OVER () = 0 THEN 0 ELSE (x{i} - avg(x{i}) OVER ()) / stddev_samp(x{i}) OVER () END"
        for i in range(6)
    ) + "] AS scaled FROM t"
    assert_same_rows(queries.standardize_features(spark, small_dir), duckdb_rows(small_dir, sql))
