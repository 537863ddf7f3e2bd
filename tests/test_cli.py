import pyarrow.parquet as pq
import pytest

from fxspark.cli import main
from fxspark.jobs.catalog import all_jobs
from fxspark.session import unique_name
from tests import odd_tables


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.usefixtures("spark")
def test_run_writes_job_output(odd_dir, tmp_path):
    assert (
        main(
            ["run", "rate_validity_audit", odd_dir, "--output", str(tmp_path / "audit")]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "audit").num_rows == 4


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("job", ["date_coverage", "stream_latest_movers"])
def test_run_reports_missing_input_path(tmp_path, capsys, job):
    assert main(["run", job, str(tmp_path / "nowhere")]) == 1
    message = capsys.readouterr().err.splitlines()[-1]
    assert message.startswith("fxspark: ") and "nowhere" in message


@pytest.mark.usefixtures("spark")
def test_run_does_not_overwrite_existing_output_directory(odd_dir, tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("keep")
    assert main(["run", "date_coverage", odd_dir, "--output", str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_run_rejects_warehouse_option_for_job_without_tables(odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "rate_validity_audit", odd_dir, "--warehouse", str(tmp_path)])


@pytest.mark.usefixtures("spark")
def test_refresh_exit_code_reports_success_or_failure(odd_dir, tmp_path, capsys):
    refresh_args = [
        "refresh",
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace",
        unique_name("fx"),
    ]
    assert (
        main([*refresh_args, "--data-dir", odd_dir, "--run-time", "2025-06-01T08:00"])
        == 0
    )
    assert "gold_daily_movers" in capsys.readouterr().out
    odd_tables.write_empty(tmp_path)
    assert main([*refresh_args, "--data-dir", str(tmp_path)]) == 1
    assert "no valid rate" in capsys.readouterr().err
