"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from starmart.cli import main


@pytest.mark.usefixtures("spark")
def test_queries_can_be_listed_and_run(
    awkward_dir: str, capsys: pytest.CaptureFixture
) -> None:
    main(["queries"])
    assert "salary_bands" in capsys.readouterr().out
    main(["query", "salary_bands", "--sources", awkward_dir])
    assert "bonus_ratio" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_report_fails_on_missing_warehouse(tmp_path: Path) -> None:
    with pytest.raises(SystemExit, match="No load has finished"):
        main(["report", "audit", "--warehouse", str(tmp_path / "typo")])
