"""Jobs over the raw feeds.

Each job takes a ``SparkSession`` and the folder holding the feeds, composes
the operators, writes the tables its step produces into a run folder under
the shared checkpoint directory, and returns its result as a DataFrame.
"""
