"""Named graphs on any Hadoop filesystem, each replaced as a whole.

A name has two places, ``<root>/<name>/{a,b}``, each for a vertex and an edge table. A save writes
both tables to the place that isn't in use and then, as its last step, marks it with the number of
the save. Readers open the place with the highest number, so they never see one new and one old
table, and a save that fails leaves the old graph as it was. One save of a name may run at a time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from linkgraph.graph import Graph, valid_graph
from linkgraph.session import mark, marks

PLACES = ("a", "b")
SAVED = "_saved-"


def _saves(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """The number of the last complete save in each place of a name, 0 for none, and the place; latest first."""
    places = (posixpath.join(root, name, place) for place in PLACES)
    return sorted(((max((int(m.removeprefix(SAVED)) for m in marks(spark, p, SAVED)), default=0), p) for p in places), reverse=True)


def graph_path(spark: SparkSession, root: str, name: str, side: str) -> str:
    """Where the ``vertices`` or ``edges`` of a named graph are; raises if it was never saved."""
    number, place = _saves(spark, root, name)[0]
    if not number:
        raise FileNotFoundError(f"no graph {name} under {root}")
    return posixpath.join(place, side)


def save_graph(g: Graph, root: str, name: str) -> None:
    """Save both tables of ``g`` under ``name``, in place of any earlier graph of that name.

    ``g`` may itself read the graph that it replaces. The replaced tables stay until the next save.
    """
    spark = g.vertices.sparkSession
    (latest, _), (_, place) = _saves(spark, root, name)
    g.vertices.write.mode("overwrite").parquet(posixpath.join(place, "vertices"))
    g.edges.write.mode("overwrite").parquet(posixpath.join(place, "edges"))
    mark(spark, place, f"{SAVED}{latest + 1}")


def load_graph(spark: SparkSession, root: str, name: str) -> Graph:
    """Open a named graph, checking ``id``, ``src`` and ``dst`` and dropping invalid rows."""
    v, e = (spark.read.parquet(graph_path(spark, root, name, side)) for side in ("vertices", "edges"))
    return valid_graph(v, e)
