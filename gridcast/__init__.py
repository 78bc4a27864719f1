"""gridcast: point-in-time scoring and forecasting of entity-by-period panels on Spark.

The first preset is weekly American-football statistics: raw feeds are
ingested into typed, season-versioned tables, checked, scored under
configurable rules, turned into leakage-free features and used to fit and
compare baseline and boosted-tree projections on held-out seasons.
"""

__version__ = "0.1.0"
