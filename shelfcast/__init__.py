"""shelfcast: store-sales forecasting, prediction-table checks, knowledge retrieval
and agent-run scoring as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame; jobs in
``shelfcast.plans`` and ``shelfcast.streaming`` read tables from a folder,
compose the operators and write their results.
"""

__version__ = "0.1.0"
