import pytest

from gridmill import jobs
from tests import brute


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_validation_matches_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.request_id: list(r.reasons) for r in jobs.validate_run_inputs(spark, data_dir).collect()}
    assert got == brute.validation(data_dir)


def test_validation_at_larger_scale(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = {r.request_id: list(r.reasons) for r in jobs.validate_run_inputs(spark, data_dir).collect()}
    want = brute.validation(data_dir)
    assert got == want
    assert {tuple(v) for v in want.values()} >= {("bad_json",), ("bad_entry",), ("no_as_of",), ("bad_utf8",)}
