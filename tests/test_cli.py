from datetime import datetime

import pytest

from martwright.cli import build_parser, main
from martwright.plans.claims.duckdb_sql import CLAIMS_MISSING
from martwright.plans.claims.recovery import RecoveryRules
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "options", "parameters"),
    [
        ("sales_features", [], {}),
        ("basket_lines", ["--fiscal-year", "2007"], {"fiscal_year": "2007"}),
        ("approx_heavy_keys", ["--min-share", "0.1"], {"min_share": 0.1}),
        (
            "prospect_mailing_list",
            ["--no-refit", "--one-in", "3"],
            {"refit": False, "one_in": 3},
        ),
        (
            "claims_recover",
            ["--rules", '{"source_id": 3}'],
            {"rules": RecoveryRules(source_id=3)},
        ),
        (
            "product_report_export",
            ["--keys", '["1"]', "--run-time", "2020-01-02T03:04"],
            {"keys": ["1"], "run_time": datetime(2020, 1, 2, 3, 4)},
        ),
    ],
)
def test_parses_options_into_job_parameters(job, options, parameters):
    parsed = vars(build_parser().parse_args([job, "data", *options]))
    assert parsed.pop("job").__name__ == job
    assert parsed == {"data_dir": "data", "save": None, **parameters}


def test_save_option_writes_result_as_parquet(spark, sample_dir, output_dir):
    main(["claims_missing", sample_dir, "--save", output_dir])
    assert assert_matches_sql(
        spark.read.parquet(output_dir), sample_dir, CLAIMS_MISSING
    )
