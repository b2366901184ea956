"""Training settings: where run names contradict them, and how runs score under each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainscope.functions import naming
from trainscope.session import materialize


def _flag(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(False)), "true").otherwise("false")


def name_conflicts(configs: DataFrame) -> DataFrame:
    """Valid configs whose run name and fields disagree, one row per config and field.

    A name starts with version and size, and may hold ``pretrained`` or ``scratch`` as one of its
    pieces between '_', and ``rectTrue`` or ``rectFalse`` anywhere. What it does not say is not
    compared."""
    name = F.col("experiment")
    pieces = F.filter(F.split(name, "_", -1), lambda p: p.isin("pretrained", "scratch"))
    rect = F.regexp_extract(name, "rect(True|False)", 1)
    sides = [
        ("model", F.substring_index(name, "_", 1), F.concat("model_version", "model_size")),
        ("pretrained", F.when(F.size(pieces) > 0, _flag(F.get(pieces, 0) == "pretrained")), _flag(F.col("pretrained"))),
        ("rect_mode", F.when(rect != "", F.lower(rect)), _flag(F.col("rect_mode"))),
    ]
    said = F.array(
        *[F.struct(F.lit(f).alias("field"), a.alias("in_name"), b.alias("in_config")) for f, a, b in sides]
    )
    return (
        configs.select("config_id", "experiment", F.inline(said))
        .where(F.col("in_name") != F.col("in_config"))
        .select("config_id", "field", "experiment", "in_name", "in_config")
    )


def setting_scores(summary: DataFrame, configs: DataFrame) -> DataFrame:
    """How the summarised runs score under every value of every setting, beside the mean that runs
    of the same model sizes reach (``peer_map50_95``)."""
    freeze = F.col("freeze_layers")
    settings = {
        "version": naming.capitalize_version("model_version"),
        "model_size": naming.size_label("model_size"),
        "pretrained": _flag(F.col("pretrained")),
        "freeze_layers": F.when(freeze != "", freeze),
        "rect_mode": _flag(F.col("rect_mode")),
        "epochs": F.col("epochs").cast("string"),
        "early_stop_epochs": F.col("early_stop_epochs").cast("string"),
    }
    given = F.array(*[F.struct(F.lit(s).alias("setting"), v.alias("value")) for s, v in settings.items()])
    # Stored, because the runs are read once for the means by size and once for the settings.
    runs = materialize(
        summary.select("config_id", "map50_95").join(
            configs.select("config_id", settings["model_size"].alias("size"), given.alias("given")), "config_id"
        )
    )
    peers = runs.groupBy("size").agg(F.avg("map50_95").alias("peer"))
    return (
        runs.join(peers, "size")
        .select("map50_95", "peer", F.inline("given"))
        .groupBy("setting", "value")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.max("map50_95").alias("best_map50_95"),
            F.avg("map50_95").alias("mean_map50_95"),
            F.avg("peer").alias("peer_map50_95"),
        )
    )


def setting_effects(summary: DataFrame, configs: DataFrame, keys: DataFrame) -> DataFrame:
    """What changing one setting does to score and latency, one row per setting and pair of values.

    Runs alike in all other settings form a set. Only sets that hold both values count, all the same whatever
    their size, so what else differs between runs has no influence. ``keys`` has the version and
    descriptor of every config. Runs are averaged per set and value before values meet."""
    freeze = F.col("freeze_layers")
    values = {
        "version": F.col("version"),
        "model_size": naming.size_label("model_size"),
        "pretrained": _flag(F.col("pretrained")),
        "freeze_layers": F.when(freeze != "", freeze),
        "rect_mode": _flag(F.col("rect_mode")),
        "descriptor": F.col("descriptor"),
    }
    given = configs.select("config_id", "model_size", "pretrained", freeze, "rect_mode").join(
        keys.select("config_id", "version", "descriptor"), "config_id"
    )
    views = [
        F.struct(
            F.lit(setting).alias("setting"),
            F.struct(*[v.alias(s) if s != setting else F.lit(None).cast("string").alias(s) for s, v in values.items()]).alias("others"),
            value.alias("value"),
        )
        for setting, value in values.items()
    ]
    scores = materialize(
        summary.select("config_id", "map50_95", "latency_ms")
        .join(given.select("config_id", F.array(*views).alias("views")), "config_id")
        .select("map50_95", "latency_ms", F.inline("views"))
        .groupBy("setting", "others", "value")
        .agg(F.avg("map50_95").alias("score"), F.avg("latency_ms").alias("latency"))
        .withColumn("rank", F.struct(F.col("value").isNotNull(), F.coalesce("value", F.lit(""))))
    )
    a, b = (
        scores.select("setting", "others", *[F.col(c).alias(f"{c}_{side}") for c in ("value", "score", "latency", "rank")])
        for side in "ab"
    )
    return (
        a.join(b, ["setting", "others"])
        .where(F.col("rank_a") < F.col("rank_b"))
        .groupBy("setting", "value_a", "value_b")
        .agg(
            F.count(F.lit(1)).alias("n_sets"),
            F.avg(F.col("score_b") - F.col("score_a")).alias("map50_95_effect"),
            F.avg(F.col("latency_b") - F.col("latency_a")).alias("latency_effect_ms"),
        )
    )
