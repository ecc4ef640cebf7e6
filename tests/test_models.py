"""Model invariants on the real sessions and on small planted data."""

import numpy as np
import pytest

from telemetry_spark.models import  pca, pipeline
from telemetry_spark.models.features import Z_FEATURES
from telemetry_spark.tables import load_tables


@pytest.fixture(scope="module")
def data(spark, sf001):
    return pipeline.session_data(load_tables(spark, sf001))


def test_standardized_columns_have_mean_0_and_deviation_1(data):
    z = data.z.toPandas()
    for c in Z_FEATURES:
        col = z[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1.0) < 1e-9 or np.all(col == 0)


def test_pca_matches_numpy(data):
    out = pca.pca_projection(data.scaled, Z_FEATURES).toPandas().sort_values("session_id")
    z = data.z.toPandas().sort_values("session_id")[Z_FEATURES].to_numpy()
    centred = z - z.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    order = np.argsort(values)[::-1][:2]
    for i, c in zip(order, ("pc1", "pc2")):
        v = vectors[:, i]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(out[c].to_numpy(), centred @ v, atol=1e-8)
