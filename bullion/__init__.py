"""bullion: gold-market and macro time-series analytics on Spark DataFrames.

The library lands raw price bars, economic series and spreadsheets, merges
repeated fetches into current histories, aligns series by month, quarter or
year, and computes rolling correlations, a weighted valuation score, driver
comparisons, latest-value metrics and data-quality reports. Every
transformation is a DataFrame-in, DataFrame-out function planned by Catalyst,
and every time-series operator works on one series or on many at once.
"""

__version__ = "0.1.0"
