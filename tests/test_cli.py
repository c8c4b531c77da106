from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from bankspark.cli import main
from tests.support import read_table_values


def test_passes_options_to_job_and_writes_result(spark, extracts, target, tmp_path):
    source = extracts(
        accounts=[{"account_type": "investment", "status": "active", "balance": 200}]
    )
    options = [
        "--target",
        target,
        "--rate",
        "0.025",
        "--as-of",
        "2025-02-10",
        "--output",
        str(tmp_path / "result"),
    ]
    main(["apply_investment_interest", source, *options], spark)
    assert pq.read_table(tmp_path / "result")["new_balance"].to_pylist() == [
        Decimal(205)
    ]
    assert read_table_values(spark, target, "interest_credits", "month") == [
        date(2025, 2, 1)
    ]


def test_sql_command_prints_result(spark, extracts, capsys):
    main(["sql", extracts(customers=[{}] * 17), "SELECT * FROM customer_count"], spark)
    assert "|17 " in capsys.readouterr().out


def test_stream_accepts_files_per_batch_option(spark, extracts, capsys):
    options = ["--limit", "2", "--files-per-batch", "1"]
    main(
        ["stream_daily_withdrawal_limits", extracts(card_movements=[{}, {}]), *options],
        spark,
    )
    assert "|20.00 " in capsys.readouterr().out


def test_malformed_option_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["apply_investment_interest", "anywhere", "--rate", "one"])
    assert "not a number: 'one'" in capsys.readouterr().err
