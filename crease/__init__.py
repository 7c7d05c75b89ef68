"""crease: cricket match and ball-by-ball analytics on Apache Spark.

The package turns raw match sheets, a ball-by-ball feed and its per-match info
files into published ``matches`` and ``deliveries`` tables, answers team, player,
season, toss and venue questions over them, runs data-quality checks, and trains
a random forest that gives head-to-head win probabilities for whole
tables of fixtures.  Every step is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
