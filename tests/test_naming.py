"""Naming rules on small rows made up for the test, odd ones included."""

import pytest

from trainscope.functions import naming


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("net11n_pretrained_backbone_rectFalse_size640_b7", "size640"),
        ("x_rectFalse_corrected", "cor"),
        ("plain_name", None),
        ("a_rectTrue", None),
        ("a_rectTrue_", None),
        ("a_rect__x", None),
    ],
)
def test_name_descriptor_piece(spark, name, expected):
    got = _one(spark, naming.name_descriptor("e"), "e string", (name,))
    want = expected.replace("size", "sz") if expected else None
    assert got == want


def test_series_name_example(spark):
    row = ("net11", True, "backbone", False, "net11n_pretrained_backbone_rectFalse_size640_b7")
    expr = naming.series_name("v", "p", "f", "r", "e")
    got = _one(spark, expr, "v string, p boolean, f string, r boolean, e string", row)
    assert got == "Net11 Pretr. backbone sz640"


def test_series_name_defaults_and_flag(spark):
    row = (None, None, "", True, "abc")
    expr = naming.series_name("v", "p", "f", "r", "e")
    got = _one(spark, expr, "v string, p boolean, f string, r boolean, e string", row)
    assert got == "Unknown Scratch rect"


@pytest.mark.parametrize(
    "name,label",
    [
        ("net_pretrained_backbone_rectFalse", "net pret. back. "),
        ("a___b", "a  b"),
        ("x_rectTrue_y", "x rect y"),
        ("Ünï_códe", "Ünï códe"),
    ],
)
def test_experiment_label(spark, name, label):
    assert _one(spark, naming.experiment_label("e"), "e string", (name,)) == label


@pytest.mark.parametrize(
    "size,rank", [("n", 0), ("s", 1), ("m", 2), ("l", 3), ("x", 4), ("N", 99), (" m", 99), ("xl", 99), (None, 99)]
)
def test_size_order(spark, size, rank):
    assert _one(spark, naming.size_order("s"), "s string", (size,)) == rank


def test_capitalize_version(spark):
    rows = spark.createDataFrame([("NET26",), ("net11",), (None,)], "v string")
    got = [r["c"] for r in rows.select(naming.capitalize_version("v").alias("c")).collect()]
    assert got == ["Net26", "Net11", "Unknown"]


def test_training_variant_keeps_none_text(spark):
    got = _one(spark, naming.training_variant("p", "f"), "p boolean, f string", (True, "none"))
    assert got == "Pretr. none"
