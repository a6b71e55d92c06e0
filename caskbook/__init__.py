"""caskbook: procurement and retail-sales analytics for a wine and spirits distributor, on Spark.

The package turns raw purchase, price-list, invoice and sales exports into a vendor-by-brand
summary with profit, margin and turnover measures, answers business questions over it, profiles
and tests the data, forecasts daily vendor sales and trains sales regressions.  Every function
takes and returns Spark DataFrames; only the functions that store results run Spark actions.

Layout:
    sources    reading raw tables, CSV landing folders and the versioned table store
    functions  column expressions shared by the operators (division, trimming, labels, dates)
    operators  the analytics themselves, one module per area
    plans      one function per named report, each taking (spark, source folder)
    streaming  Structured Streaming jobs over the sales feed
"""

__version__ = "0.1.0"
