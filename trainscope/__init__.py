"""trainscope: Spark jobs that compare machine-learning training experiments.

The library reads an experiment tracking store (collections of runs with their YAML
configs, per-epoch CSV logs and inference benchmarks) into DataFrames and derives, as
plain DataFrame-in / DataFrame-out operators:

* each run's best checkpoint and a per-run summary with series, size rank and benchmark;
* training histories and long-form metric, loss and error curves;
* leaderboards of runs and model series, accuracy-versus-cost trade-offs and Pareto
  frontiers, precision/recall points;
* a report of skipped, duplicated or incomplete inputs;
* streaming variants that keep curves and best checkpoints current as logs arrive.

Layout:

``sources``   reading the tracking store and raw experiment folders, writing tables
``functions`` column expressions (naming rules, measures, paths, headers)
``operators`` relational operators over the store's DataFrames
``plans``     whole jobs: one function per result, the report writer
``streaming`` Structured Streaming jobs over arriving log rows and benchmark batches
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
