"""Figures for logged questions: each must equal what the single analysis returns for its arguments."""

import os
import re

import pytest
from cargolens.operators.assistant_figures import covered_values
from cargolens.plans.tables import questions


def test_an_argument_covers_what_contains_it(spark):
    values = spark.createDataFrame([(v,) for v in ("Cycling", "Cycling Accessories", "Motorcycling", "a.b", "axb", "", "É", "Tee")], "v string")
    wanted = spark.createDataFrame([(a,) for a in ("cycling", "A.B", "é", "ee", None, "nothing")], "a string")
    assert sorted(map(tuple, covered_values(wanted, values).collect())) == [
        ("A.B", "a.b"), ("cycling", "Cycling"), ("cycling", "Cycling Accessories"), ("cycling", "Motorcycling"), ("ee", "Tee"), ("é", "É"),
    ]
