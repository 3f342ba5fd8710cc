"""Breach-incident and account analytics on Spark.

Subpackages:

* ``functions``: column expressions for parsing feed text and for account rules;
* ``sources``: the incident feed, catalog tables, delimited text, CSV export, JDBC;
* ``operators``: reports, summaries, feed checks, account batches, login audits,
  learned models and name clustering, each a function from DataFrames to a DataFrame;
* ``streaming``: the same jobs kept current over arriving rows;
* ``plans``: ready-made jobs that read a data folder and return a result.
"""

__version__ = "0.1.0"
