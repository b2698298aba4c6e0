"""tally: Spark-native text, page-view and market-basket analytics.

The package is a set of ``DataFrame -> DataFrame`` building blocks:

* ``tally.sources``    parse raw line tables (corpus files, page-view dumps,
  basket files, a stop-word list) into typed DataFrames;
* ``tally.operators``  term statistics, inverted indexes, page-view reports and
  frequent-itemset miners expressed with Spark SQL operators;
* ``tally.sinks``      text outputs in the formats the downstream tools read;
* ``tally.plans``      end-to-end jobs over a folder of landing tables;
* ``tally.streaming``  incremental versions of the counting jobs.
"""

__version__ = "0.1.0"
