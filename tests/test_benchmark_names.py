"""Names that differ only by letter case or white space at their ends."""

from trainscope.operators.benchmarks import near_miss_names


def test_simple_case_folding_and_unicode_white_space(spark):
    # Pairs made up for the test: (benchmark model, run name, whether it is a near miss).
    cases = [
        ("maſt", "mast", True),
        ("ΟΔΟΣ", "οδος", True),
        ("µ", "μ", True),
        ("　Net11 ", "net11", True),
        ("straße", "strasse", False),
        ("STRAẞE", "straße", True),
        ("a b", "ab", False),
        ("é", "e", False),
        ("same", "same", False),
    ]
    models = spark.createDataFrame(
        [(i, i, 1, m, None, None, None, None) for i, (m, _, _) in enumerate(cases)],
        "bench_row_id long, collection_id long, row_idx long, model string, format string, size_mb double, "
        "latency_ms double, fps double",
    )
    runs = spark.createDataFrame([(i, r) for i, (_, r, _) in enumerate(cases)], "collection_id long, experiment string")
    found = {r["collection_id"] for r in near_miss_names(models, runs).collect()}
    assert found == {i for i, (_, _, near) in enumerate(cases) if near}
