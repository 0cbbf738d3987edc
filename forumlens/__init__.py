"""forumlens: Spark jobs for forum listings, comment threads and text classifiers.

The library turns landed forum listings and comment threads into typed, dated
tables, loads them incrementally, checks their quality, and trains and applies
bag-of-words Naive Bayes classifiers for hate speech and offensive language.
Every job is a DataFrame plan (or an MLlib pipeline) so that Spark partitions,
shuffles and optimises the work.
"""

__version__ = "0.1.0"
