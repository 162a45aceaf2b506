"""Scoring from two streams ends like the batch result, whatever arrives first and however often it stops."""

import os

import numpy as np
import pandas as pd
import pytest
from marketframe.plans.bars import clean_bars
from marketframe.plans.forecasting import POOLED_FEATURES
from marketframe.plans.macro import reduced_releases
from marketframe.plans.regressions import SERIES
from marketframe.streaming.day_scoring import  link_days

COLUMNS = ["symbol", "date", "prev_date", "prediction"]


class State:
    """Stands for Spark's state of one symbol."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_a_late_day_gets_its_previous_day_and_moves_the_next_ones():
    state = State()

    def arrive(*days: int) -> list[tuple]:
        rows = pd.concat(link_days(("A",), iter([pd.DataFrame({"symbol": "A", "day": np.array(days, np.int32)})]), state))
        return list(zip(rows["day"], rows["prev_day"]))

    assert arrive(10) == []
    assert arrive(20, 10, 20) == [(20, 10)]
    assert arrive(15, 20) == [(15, 10), (20, 15)]
    assert arrive(-3) == [(10, -3)]
    assert arrive(15) == []
