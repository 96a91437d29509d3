"""tidegraph: social-graph analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so Catalyst plans it and the cluster runs it:

* ``sources``   - declared table schemas, readers and sinks
* ``functions`` - reusable column expressions (experiment arms, weights, rounding)
* ``operators`` - graph, feature, recommendation, evaluation, engagement and
  community operators
* ``plans``     - the batch jobs and named queries composed from the operators
* ``streaming`` - Structured Streaming jobs over live follow and engagement events
"""

__version__ = "0.1.0"
