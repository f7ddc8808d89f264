"""The command line finds every job and runs one."""

from __future__ import annotations

from plinth.__main__ import main


def test_list_and_run(spark, sf0001, capsys):
    assert main(["list"]) == 0
    assert "price_iqr_fences" in capsys.readouterr().out
    assert main(["run", "seller_describe", sf0001, "--show", "1"]) == 0
    assert "top" in capsys.readouterr().out
