"""playmart: a Spark-native star-schema warehouse for music-streaming activity logs.

Raw JSON listening logs and a song catalogue are staged, validated, deduplicated and
loaded into a star schema (one play fact and four dimensions); reports and analytics
run over the staged log and the model. Every transform is a function from DataFrames
to a DataFrame, planned by Catalyst; only :mod:`playmart.warehouse` writes storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
