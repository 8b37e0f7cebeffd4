from __future__ import annotations

import json
import re

import pytest

from starwright.cli import main
from starwright.queries import QUERIES


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data-dir", "anywhere"])
    assert "weekly_retention" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__[:20]}" in help_text
        for name, query in QUERIES.items()
    )
