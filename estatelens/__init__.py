"""estatelens: real-estate market analytics on Spark.

Load listings, property attributes, agents, home sales and buyers; search
listings; and answer a catalogue of pricing, sales, agent and buyer questions.
Every query is a function from DataFrames to a lazy DataFrame built from
Spark's own operators, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
