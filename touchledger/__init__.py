"""Multi-touch marketing attribution on Apache Spark.

touchledger builds customer journeys from sessions, session costs and orders, attributes orders to
sessions with the initializer/holder/closer (IHC) model, and reports cost and revenue by channel.
"""

__version__ = "0.1.0"
