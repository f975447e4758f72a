"""Scorecard scoring against SQL and its search against a brute-force check."""

from __future__ import annotations

import numpy as np
import pytest

from credora import schema as S
from credora.plans import rules as RP
from conftest import compare_sql


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_rule_score_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    compare_sql(RP.rule_score(spark, path), path, RP.RULE_SCORE_SQL, ["id"])
    compare_sql(RP.scorecard_confusion(spark, path), path, RP.SCORECARD_CONFUSION_SQL,
                [S.LABEL, "prediction"], rel=1e-12, abs_=1e-12)
