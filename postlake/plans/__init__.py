"""Jobs and analyses composed from sources, operators and sinks.

Every public function takes a ``SparkSession`` and the folder holding the
input tables and returns a ``DataFrame``; keyword arguments carry the
parameters of the analysis.
"""
