"""keyline: batch and streaming analytics over keyed records and text lines, on Spark DataFrames.

Layout:

- ``keyline.sources``   reading line tables and text folders, local lists, text and record sinks
- ``keyline.functions`` column expressions: word splitting, URL segments, user/day parsing, record text
- ``keyline.operators`` DataFrame -> DataFrame operators: row transforms, joins and co-groups,
  keyed and seeded aggregation, ranking, sketches, layout and reuse
- ``keyline.plans``     ready-made jobs over the line tables and keyed tables
- ``keyline.streaming`` Structured Streaming versions of the text jobs

Every operator is a plain function that takes and returns DataFrames, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]


def _ship_functions_by_value() -> None:
    # Python functions defined in this package (row functions, partition functions, aggregates)
    # are sent to executors by value, so workers need not have the package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
