"""Releases are reused while their input stays the same, and replaced when it changes."""

import pytest

from formline.operators import models
from formline.sources import tables


@pytest.fixture()
def no_fits(monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a stored model should have been used")

    def forbid():
        monkeypatch.setattr(models, "fit_result_model", refuse)
        monkeypatch.setattr(models, "fit_goal_models", refuse)

    return forbid


def test_input_state_sees_content_not_order(spark):
    columns = ", ".join(f"{c} string" for c in tables.FEED_MATCH_COLUMNS)
    rows = [tuple(f"{i}{c}" for c in tables.FEED_MATCH_COLUMNS) for i in range(9)]
    files = spark.createDataFrame([(1, ["Date"])], "delivery_id long, header_columns array<string>")

    def state(data):
        return tables.state_of(spark.createDataFrame(data, columns), files)

    moved = [(None, *rows[0][1:]), *rows[1:]], [(rows[0][0], None, *rows[0][2:]), *rows[1:]]
    assert state(rows) == state(rows[::-1])
    assert len({state(x) for x in (rows, rows[1:], rows + rows[:1], *moved, [])}) == 6
