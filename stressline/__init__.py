"""stressline: a Spark-native equity-market stress monitor.

Daily price bars, macro series and company filing text go in; weekly 0-100
component scores, a weighted stress index with an uncertainty band, regime
labels, rule-based explanations and a backtest come out, for any number of
stock baskets at once.  Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
