"""Searching a graph for patterns of any length and shape, written as text.

A pattern is steps ``(x)-[e]->(y)`` joined by ``;``. Every step becomes a table of the links that
its filters allow. The search starts with the smallest of them and adds one vertex after the other.
Before that, links that lead to no later vertex are dropped, so walks rarely end in the middle.

A vertex that closes a loop has several links to vertices found before. Each match is then
extended along the link with the fewest choices, and the others are only checked: a triangle with a
page that everything links to costs no more than the other two pages' links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.graph import Graph
from linkgraph.operators.patterns import CLEANED_TABLES, Filter, check_elements, step_edges
from linkgraph.session import checkpoint

STEP = re.compile(r"\s*\((\w*)\)-\[(\w*)\]->\((\w*)\)\s*")


def parse_motif(motif: str) -> list[tuple[str, str, str]]:
    """The start, edge and end of each step; empty names are anonymous. Raises for any other text."""
    steps = [STEP.fullmatch(part) for part in motif.split(";")]
    if None in steps:
        raise ValueError(f"expected steps like (a)-[e]->(b) with ; between them, not {motif!r}")
    found = [step.groups() for step in steps]
    edges = [e for _, e, _ in found if e]
    if len(set(edges)) < len(edges) or set(edges) & {v for s, _, d in found for v in (s, d)}:
        raise ValueError(f"an edge's name stands for one step only: {motif!r}")
    return found


@dataclass
class _Links:
    """What one step allows for its named vertices: a column for each of ``ends``."""

    ends: tuple[str, ...]
    rows: DataFrame
    size: int

    def known(self, new: str) -> str:
        """The end that isn't ``new``."""
        return self.ends[self.ends[0] == new]

    def keep(self, other: DataFrame, column: str) -> None:
        self.rows = self.rows.join(other.select(column), column, "left_semi")


def _links(g: Graph, steps, filters, columns: dict[str, str]) -> list[_Links]:
    """The links of each step; steps that ask for the same share one table."""
    tables, found = {}, []
    for start, edge, end in steps:
        asked = [[(f.prop, f.op, f.value) for f in filters if f.element == name] for name in (start, edge, end)]
        key = repr((asked, bool(start), bool(end), start == end))
        if key not in tables:
            rows = step_edges(g, filters, columns, start, edge, end)
            if start and start == end:
                rows = rows.filter("src = dst").select("src")
            elif not start and not end:
                rows = rows.limit(1)
            elif not start or not end:
                rows = rows.select("src" if start else "dst").distinct()
            rows = checkpoint(rows)
            tables[key] = rows, rows.count()
        rows, size = tables[key]
        ends = tuple(dict.fromkeys(columns[name] for name in (start, end) if name))
        found.append(_Links(ends, rows.toDF(*ends) if ends else rows, size))
    return found


def _plan(links: list[_Links]) -> list[tuple[str | None, list[_Links]]]:
    """In which order to use the links: each entry has the vertex that it adds, if just one, and the links to do so."""
    left, bound, order = list(links), set(), []
    while left:
        checks = [x for x in left if set(x.ends) <= bound]
        adding = defaultdict(list)
        for x in left:
            if len(set(x.ends) - bound) == 1 and set(x.ends) & bound:
                adding[(set(x.ends) - bound).pop()].append(x)
        if checks:
            entry = None, checks
        elif adding:
            new = min(adding, key=lambda v: (min(x.size for x in adding[v]), -len(adding[v]), v))
            entry = new, adding[new]
        else:
            entry = None, [min(left, key=lambda x: x.size)]
        order.append(entry)
        bound |= {end for x in entry[1] for end in x.ends}
        left = [x for x in left if all(x is not used for used in entry[1])]
    return order


def _drop_dead_ends(order: list[tuple[str | None, list[_Links]]]) -> None:
    """From the last entry to the first, keep only links whose ends the later entries can use."""
    source, later = {}, set()
    for _, links in order:
        for x in links:
            for end in x.ends:
                source.setdefault(end, x)
    for _, links in reversed(order):
        for x in links:
            if id(x) in later:
                x.rows = checkpoint(x.rows)
            for end in x.ends:
                if source[end] is not x and all(source[end] is not y for y in links):
                    source[end].keep(x.rows, end)
                    later.add(id(source[end]))


def _add_vertex(matches: DataFrame, new: str, links: list[_Links]) -> DataFrame:
    """Extend each match along whichever of ``links`` offers it the fewest vertices; the others must hold too."""
    if len(links) == 1:
        return matches.join(links[0].rows, links[0].known(new))
    choices = [f"choices{i}" for i in range(len(links))]
    for x, name in zip(links, choices):
        matches = matches.join(x.rows.groupBy(x.known(new)).agg(F.count("*").alias(name)), x.known(new))
    fewest = F.array_position(F.array(*choices), F.least(*choices))
    matches, parts = checkpoint(matches.withColumn("fewest", fewest).drop(*choices)), []
    for i, x in enumerate(links, 1):
        part = matches.filter(F.col("fewest") == i).drop("fewest").join(x.rows, x.known(new))
        for other in links:
            if other is not x:
                part = part.join(other.rows, list(other.ends), "left_semi")
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def motif_search(g: Graph, motif: str, filters: tuple[Filter, ...] = ()) -> DataFrame:
    """``vertices``: the ids of the named vertices, in order of first mention, of each distinct match of ``motif``.

    A name that comes again is the same vertex, while different names may share one. Named
    vertices are vertices of the graph; each ``()`` is any title of its own. All ``filters`` must
    hold; they name vertices or edges of the motif. Parts of a motif that share no vertex are
    combined in every way. Raises for a malformed motif, an unknown element or an unknown property.
    """
    steps = parse_motif(motif)
    columns = {name: f"v{i}" for i, name in enumerate(dict.fromkeys(v for s, _, d in steps for v in (s, d) if v))}
    check_elements(filters, (*columns, *(e for _, e, _ in steps if e)))
    for f in filters:
        if f.prop not in (g.vertices if f.element in columns else g.edges).columns:
            raise ValueError(f"{f.element} has no property {f.prop}")

    links = _links(g, steps, filters, columns)
    order = _plan([x for x in links if x.ends])
    _drop_dead_ends(order)
    matches = None
    for new, some in order:
        if new:
            matches = _add_vertex(matches, new, some)
        elif matches is None:
            matches = some[0].rows
        elif set(some[0].ends) <= set(matches.columns):
            for x in some:
                matches = matches.join(x.rows, list(x.ends), "left_semi")
        else:
            matches = matches.crossJoin(some[0].rows)
    if matches is None:
        matches = links[0].rows.limit(1)
    if not all(x.size for x in links):
        matches = matches.limit(0)
    return matches.select(F.array(*columns.values()).cast("array<string>").alias("vertices"))


# Reference SQL for the sample searches: triangles, four steps into history, and mutual links with a common target.
MOTIF_SEARCH_SQL = CLEANED_TABLES + """,
N AS (SELECT * FROM E WHERE src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V))
SELECT 1 AS search, [x.src, y.src, z.src] AS vertices
FROM N x JOIN N y ON x.dst = y.src JOIN N z ON y.dst = z.src AND z.dst = x.src
UNION ALL
SELECT 2, [w.src, x.src, y.src, z.src, z.dst]
FROM N w JOIN N x ON w.dst = x.src JOIN N y ON x.dst = y.src JOIN N z ON y.dst = z.src JOIN V ON V.id = z.dst
WHERE w.src = 'Lyfa Kygachéba' AND V.category = 'history'
UNION ALL
SELECT 3, [x.src, x.dst, y.dst]
FROM N x JOIN N back ON back.src = x.dst AND back.dst = x.src JOIN N y ON y.src = x.src JOIN N z ON z.src = x.dst AND z.dst = y.dst
WHERE x.internal_clickstream > 20 AND y.dst IN (SELECT src FROM E)"""
