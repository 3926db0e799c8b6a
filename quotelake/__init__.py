"""quotelake: a Spark-native data lake for scraped stock fundamentals.

Pages are broken into label/value cells, typed from pt-BR text, published as
JSON messages, validated against a schema contract, and landed in an
append-only raw history, a keyed current-state store and a latest-per-key
processed table that Spark SQL can query.
"""

__version__ = "0.1.0"
