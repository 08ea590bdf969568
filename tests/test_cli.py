"""The command line lists the jobs and runs one with parameters."""

import pytest

from vatledger.__main__ import available, main, parse_value
from vatledger.operators.scope import Scope


def test_every_packaged_job_is_available():
    jobs = available()
    assert {"vat_box_totals", "vat_return", "audit_box_totals_stream", "invoice_incremental_merge"} <= set(jobs)
    assert len(jobs) == 87


def test_scope_parameter_parsing():
    fn = available()["vat_box_totals"]
    assert parse_value(fn, "scope", "Alpha Ltd,2022-07-01,") == Scope("Alpha Ltd", "2022-07-01", None)


def test_run_writes_result(spark, sf0001, work_dir):
    out = work_dir + "/boxes"
    main(["vat_box_totals", sf0001, "--out", out, "--set", "scope=Umzila Fresh Produce CC,2022-01-01,"])
    assert spark.read.parquet(out).count() == 10


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "--out", "/nowhere"])


def test_output_folder_is_required():
    with pytest.raises(SystemExit):
        main(["vat_box_totals", "/nowhere"])
