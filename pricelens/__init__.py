"""pricelens: retail wine-price analytics on Spark.

The package turns collected shop pages into raw price listings, cleans them
into comparable 750 ml prices, and builds the market reports (category
summary, quality report, retailer means and coverage, price histogram) plus
weekly history, indicator series and streaming extraction.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions; the one exception is the JSON-LD walker, an
Arrow-batched pandas UDF.
"""

__version__ = "0.1.0"
