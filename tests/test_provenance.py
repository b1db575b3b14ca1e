import os

import pytest

from reelkit.plans import provenance as P
from tests.oracle import assert_same, duck

CASES = [
    (P.provenance_latest, P.PROVENANCE_LATEST_SQL),
    (P.model_lineage, P.MODEL_LINEAGE_SQL),
    (P.snapshot_usage, P.SNAPSHOT_USAGE_SQL),
    (P.audit_trail, P.AUDIT_TRAIL_SQL),
    (P.provenance_summary, P.PROVENANCE_SUMMARY_SQL),
    (P.model_catalog, P.MODEL_CATALOG_SQL),
    (P.compliance_audit, P.COMPLIANCE_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
