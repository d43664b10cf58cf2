"""reelrank: recommendation analytics for a movie site, built on Spark DataFrames.

The package turns a movie catalogue, user accounts, ratings, tags, the server's
rating log and factor vectors into popularity statistics, factor-model and
content-based recommendations, text search, real-time recommendations and
answers to the site's read requests.

Layout:
    functions/  column expressions (text cleaning, time, vectors, hashing)
    sources/    table schemas, readers, cleaning with quarantine, writers
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole queries and jobs over a folder of tables
    streaming/  Structured Streaming jobs over the rating log
"""

__version__ = "0.3.0"
