"""Reports, features and clusters of small made-up tables, with the rows they must give."""

from __future__ import annotations

import pytest
from nutrilake.operators import reports as R
from nutrilake.schemas import NUTRIENTS

SCHEMA = (
    "id string, product_name string, categories string, nutriscore string, additives_list array<string>, health_score double, "
    + "is_ultra_processed boolean, is_bio boolean, " + ", ".join(f"{n} double" for n in NUTRIENTS)
)


def product(id, score=0.0, additives=(), ultra=False, bio=False, grade=None, category="Snacks", nutrients=0.0):
    return (id, f"name {id}", category, grade, list(additives), score, ultra, bio, *[nutrients + i for i in range(8)])


@pytest.fixture(scope="module")
def processed(spark):
    rows = [
        product("1", 5.0, grade="a", bio=True, nutrients=2.0),
        product("2", 2.0, ["e1", "e2"], ultra=True, bio=True, grade="d", nutrients=20.0),
        product("3", 1.0, ["e1"], ultra=True, grade="e", category="Drinks", nutrients=1.0),
        product("3", 1.0, ["e1"], ultra=True, grade="e", category="Drinks", nutrients=1.0),
        product("4", 4.0, category="unknown"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_organic_comparison(processed):
    rows = {r[0]: list(r)[1:] for r in R.organic_comparison(processed).collect()}
    assert rows == {"Bio": [2, 3.5, 1.0, 1, 50.0], "Non-Bio": [3, 2.0, pytest.approx(2 / 3), 2, 66.67]}


def test_category_nutrition(processed):
    rows = {r.categories: r for r in R.category_nutrition(processed).collect()}
    assert rows["Snacks"].avg_health_score == 3.5 and rows["Drinks"].avg_health_score == 1.0
    for i, column in enumerate(R.NUTRIENT_AVERAGES.values()):
        assert rows["Snacks"][column] == pytest.approx(11.0 + i) and rows["Drinks"][column] == pytest.approx(1.0 + i)
