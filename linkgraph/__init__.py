"""Wiki link-graph analytics on Spark.

Turns a MediaWiki XML dump, a monthly clickstream and per-topic category lists into
a property graph (vertex and edge tables), enriches it with topics, traffic,
connected components and PageRank, and answers ranking, statistics, pattern and
shortest-path questions over it. Every operator is a function from DataFrames to
DataFrames; the caller owns the SparkSession and every path.
"""

from linkgraph.graph import Graph, clean_edges, clean_vertices

__all__ = ["Graph", "clean_edges", "clean_vertices"]
