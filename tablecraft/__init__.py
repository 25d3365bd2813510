"""tablecraft: batch wrangling, profiling and tabular classification on Spark.

Every public function takes and returns Spark DataFrames (or Columns), so the same
code runs on a laptop in local mode and on a cluster.  The package never creates a
SparkSession and never changes session settings; callers own the session.

Sub-packages:

* ``sources``    - reading tables, text lines and delimited files; writing outputs.
* ``functions``  - column expressions: money and date parsing, word pieces.
* ``operators``  - relational, aggregate, ordering, sampling, cleaning and
                   profiling operators built on DataFrame primitives.
* ``ml``         - feature pipelines, classifiers and exact evaluation metrics.
* ``plans``      - ready-made jobs over the shop, people, text and passenger tables.
* ``streaming``  - restartable running aggregates with Structured Streaming.
"""

__version__ = "0.1.0"
