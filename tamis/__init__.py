"""tamis: Spark operators that clean, repair, audit and explore messy tabular data.

The package is organised as:

* ``tamis.sources``   – readers and writers (export tables, semicolon CSV lines, CSV/partitioned sinks)
* ``tamis.functions`` – column expressions (tolerant parsing, label cleaning, similarity scores, ratios)
* ``tamis.operators`` – ``DataFrame -> DataFrame`` building blocks (dedup, repair, matching, profiling)
* ``tamis.plans``     – composed jobs: the rail-punctuality cleaning run, its audit report and queries
* ``tamis.streaming`` – Structured Streaming jobs over delivery files
"""

__version__ = "0.1.0"
