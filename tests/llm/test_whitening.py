import numpy as np
import pytest

from zonelens.llm.whitening import fit_whitening, identity_error, usable, whitened_column


def frame(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("width,components", [(12, 5), (12, 12), (40, 4)])
def test_components_equal_those_of_the_covariance(spark, width, components):
    rng = np.random.default_rng(width)
    rows = np.floor(rng.normal(size=(300, width)) @ rng.normal(size=(width, width)) * 8 * 0.7 ** np.arange(width)) + 1_000_000
    docs = frame(spark, rows).repartition(5)
    fitted, blocks = fit_whitening(docs, components)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    values, vectors = values[::-1][:components], vectors[:, ::-1].T[:components]
    assert fitted.deviations == pytest.approx(np.sqrt(values), rel=1e-9)
    assert np.abs((fitted.components * vectors).sum(axis=1)) == pytest.approx(np.ones(components), abs=1e-10)
    assert fitted.explained == pytest.approx(values / np.cov(rows.T, bias=True).trace())
    assert identity_error(blocks, fitted) < 1e-7
    got = dict(docs.select("vec_id", whitened_column("embedding", fitted)).collect())
    assert np.array(got[7]) == pytest.approx(fitted.of(rows[7]))


def test_constant_and_equal_directions(spark):
    corners = np.array([[x, y, z, 5, x] for x in (0, 1) for y in (0, 1) for z in (0, 1)])
    fitted, blocks = fit_whitening(frame(spark, corners), 5)
    assert fitted.deviations == pytest.approx([np.sqrt(0.5), 0.5, 0.5])
    assert fitted.components @ fitted.components.T == pytest.approx(np.eye(3))
    assert identity_error(blocks, fitted) < 1e-12


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[1, 2]] * 3])
def test_nothing_varies(spark, rows):
    fitted, blocks = fit_whitening(frame(spark, rows), 2)
    assert len(fitted.components) == 0 and fitted.count == len(rows) and identity_error(blocks, fitted) == 0


def test_unusable_vectors(spark):
    rows = frame(spark, [None, [], [1, None], [float("nan"), 1], [float("-inf"), 1], [0, 0]])
    assert [r.vec_id for r in rows.where(usable("embedding")).collect()] == [5]
