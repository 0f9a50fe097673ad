"""pubsignal: affiliate-network analytics on Spark DataFrames.

Profiles numeric columns, prepares model inputs from relational extracts,
trains and evaluates implicit-feedback recommenders, builds TF-IDF and
term-document features and classifies text by nearest neighbours.  Every
job is a plan of DataFrame / Spark ML operations; Python runs only inside
Arrow-batched tasks where a dense block computation is cheaper than SQL.
"""

__version__ = "0.1.0"
