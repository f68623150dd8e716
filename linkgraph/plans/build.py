"""Building a named graph from a page dump, a clickstream and category lists.

Every stage writes one Parquet table under ``<graph_root>/<stage>`` (overwriting)
and the next stage reads it back, so the lineage is cut at each stage and a rerun
resumes from the first stage whose table is missing. A table also names the inputs and
options it depends on: when only some inputs have changed, only the stages that use them
run again. So late clicks leave the parsed dump, the components and the ranks as they
are. The number of rows is logged after each stage.

Stages, in order::

    categories          subcategory -> topic
    block_edges         per dump block: length, page-end flag, edge fragments (small)
    block_offsets       byte base of every dump block (small)
    page_facts          one row per page record: title, namespace, redirect, tags,
                        link targets; rejected records keep their XML
    vertices_raw        id, redirect_title, namespace, tags
    links_raw           src, dst (one row per link occurrence)
    dump_rejects        dump_file, page_offset, xml
    clicks_typed        well-formed external and link lines, typed (one parse)
    clicks_external     prev_title, curr_title, clickstream
    clicks_link         prev_title, curr_title, internal_clickstream
    clickstream_rejects source_file, line_no, line
    vertices_categorised  + tag, category
    vertices            + clickstream
    edges               distinct src, dst + internal_clickstream
    components          id, component
    ranks               id, pagerank of the ranked subgraph
    vertices_cc         + component
    vertices_final      + pagerank (null outside the ranked subgraph)
    edges_final         + weight
"""

from __future__ import annotations

import hashlib
import json
import logging
import posixpath
import re
import time
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions import wikitext
from linkgraph.graph import Graph
from linkgraph.operators import extract
from linkgraph.operators.components import connected_components
from linkgraph.operators.enrich import edge_clicks, vertex_categories, vertex_clicks
from linkgraph.operators.pagerank import DEFAULT_ITERATIONS, DEFAULT_RESET, pagerank, transition_weights
from linkgraph.session import file_states, fresh_folder, growing, mark, marks, path_exists
from linkgraph.sources import categories as cats
from linkgraph.sources import clickstream as cs
from linkgraph.sources import dump

log = logging.getLogger(__name__)

ORIGIN_MARK = "_built_from_"

# Inputs and options that stages depend on, directly or through other stages.
_DUMP = ("dump_blocks", "clean_tags")
_LISTS, _CLICKS = ("category_lists",), ("clickstream_lines",)
_TOPICS = (*_DUMP, *_LISTS, "tag_position")
_RANKS = (*_TOPICS, "iterations", "reset")

#: Every stage in order, with what it depends on.
STAGES = {
    "categories": _LISTS,
    "block_edges": _DUMP,
    "block_offsets": _DUMP,
    "page_facts": _DUMP,
    "vertices_raw": _DUMP,
    "links_raw": _DUMP,
    "dump_rejects": _DUMP,
    "clicks_typed": _CLICKS,
    "clicks_external": _CLICKS,
    "clicks_link": _CLICKS,
    "clickstream_rejects": _CLICKS,
    "vertices_categorised": _TOPICS,
    "vertices": (*_TOPICS, *_CLICKS),
    "edges": (*_DUMP, *_CLICKS),
    "components": _DUMP,
    "ranks": _RANKS,
    "vertices_cc": (*_TOPICS, *_CLICKS),
    "vertices_final": (*_RANKS, *_CLICKS),
    "edges_final": (*_RANKS, *_CLICKS),
}

#: Stages that only a dump in blocks has.
BLOCK_STAGES = ("block_edges", "block_offsets")


@dataclass(frozen=True)
class BuildInputs:
    """The raw inputs: dump blocks, clickstream lines and category list rows.

    ``dump_blocks`` can also hold page records that are cut already, ``dump_file, xml``.
    """

    dump_blocks: DataFrame
    clickstream_lines: DataFrame
    category_lists: DataFrame

    @property
    def pages_are_cut(self) -> bool:
        return "xml" in self.dump_blocks.columns


def file_inputs(
    spark: SparkSession, dump_files: str | list[str], clickstream_files: str | list[str], category_folder: str
) -> BuildInputs:
    """Inputs of a build from raw files: XML dumps, clickstream TSVs and the folder of the topic lists, plain or compressed."""
    return BuildInputs(
        dump.dump_text_records(spark, dump_files),
        cs.read_clickstream_files(spark, clickstream_files),
        cats.read_category_files(spark, category_folder),
    )


@dataclass
class GraphBuild:
    """A named graph's stage tables under ``root``; stages run on demand, in order.

    ``tag_position`` picks the tag whose topic a page gets (the second by default);
    ``clean_tags`` keeps category names whole (see :func:`wikitext.category_tags`).
    """

    spark: SparkSession
    root: str
    inputs: BuildInputs
    tag_position: int = 2
    clean_tags: bool = False
    iterations: int = DEFAULT_ITERATIONS
    reset: float = DEFAULT_RESET
    resume: bool = True
    _written: set = field(default_factory=set)
    _block_parts: DataFrame | None = None

    @cached_property
    def _states(self) -> dict[str, object]:
        """Each input and option in a form that changes with its content."""
        found = {name: getattr(self, name) for name in ("tag_position", "clean_tags", "iterations", "reset")}
        for name in ("dump_blocks", "clickstream_lines", "category_lists"):
            df = getattr(self.inputs, name)
            # Spark numbers columns anew in each session.
            plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
            found[name] = [file_states(self.spark, df) or uuid.uuid4().hex, plan, df.schema.json()]
        return found

    def origin(self, stage: str) -> str:
        """A file name that stands for all that a stage depends on; its finished table holds it.

        Tables of other inputs or options are built anew. Inputs are told apart by their
        files' names, sizes and times and by the way they are read, such as a filter. Inputs that
        no file holds are never recognised as those of an earlier build.
        """
        used = json.dumps([self._states[name] for name in STAGES[stage]])
        return ORIGIN_MARK + hashlib.sha256(used.encode()).hexdigest()[:32]

    def path(self, stage: str) -> str:
        return posixpath.join(self.root, stage)

    def table(self, stage: str) -> DataFrame:
        """The stage table, computing it (and every stage it needs) first when missing."""
        p = self.path(stage)
        if stage not in self._written and not (self.resume and path_exists(self.spark, posixpath.join(p, self.origin(stage)))):
            start = time.monotonic()
            df = getattr(self, f"_stage_{stage}")()
            self._write(stage, df)
            log.info("stage %s done in %.1f s", stage, time.monotonic() - start)
        self._written.add(stage)
        return self.spark.read.parquet(p)

    def _write(self, stage: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(stage))
        mark(self.spark, self.path(stage), self.origin(stage))
        n = self.spark.read.parquet(self.path(stage)).count()
        log.info("stage %s: %d rows", stage, n)

    def run(self, ranked_only: bool = False) -> Graph:
        """Every stage; the final graph.

        With ``ranked_only`` the result is the subgraph PageRank ran on: ranked
        vertices (non-null rank) and the edges between them (non-null weight).
        """
        for stage in STAGES:
            if not (self.inputs.pages_are_cut and stage in BLOCK_STAGES):
                self.table(stage)
        g = Graph(self.table("vertices_final"), self.table("edges_final"))
        if ranked_only:
            return Graph(g.vertices.filter(F.col("pagerank").isNotNull()), g.edges.filter(F.col("weight").isNotNull()))
        return g

    # -- stages -------------------------------------------------------------------

    def _stage_categories(self) -> DataFrame:
        return cats.map_categories(cats.category_scan(self.inputs.category_lists))

    def _parts(self) -> DataFrame:
        if self._block_parts is None:
            self._block_parts = dump.block_table(self.inputs.dump_blocks)
        return self._block_parts

    def _stage_block_edges(self) -> DataFrame:
        return dump.block_edges(self._parts())

    def _stage_block_offsets(self) -> DataFrame:
        return dump.block_offsets(self.table("block_edges"))

    def _stage_page_facts(self) -> DataFrame:
        if self.inputs.pages_are_cut:
            place = (F.lit(None).cast(kind).alias(name) for name, kind in (("anchor_block", "int"), ("local_off", "long")))
            records = self.inputs.dump_blocks.select("dump_file", *place, "xml")
        else:
            records = dump.page_records(self._parts(), self.table("block_edges"), self.table("block_offsets"))
        parsed = extract.parse_records(records)
        ok = F.col("accepted")
        text = F.col("text")
        return parsed.select(
            "dump_file",
            "anchor_block",
            "local_off",
            "accepted",
            F.when(ok, F.col("title")).alias("title"),
            F.when(ok, F.col("namespace")).alias("namespace"),
            F.when(ok, wikitext.redirect_target(text)).alias("redirect_title"),
            F.when(ok, wikitext.category_tags(text, self.clean_tags)).alias("tags"),
            F.when(ok, wikitext.link_targets(text)).alias("links"),
            F.when(~ok, F.col("xml")).alias("xml"),
        )

    def _accepted(self) -> DataFrame:
        return self.table("page_facts").filter("accepted")

    def _stage_vertices_raw(self) -> DataFrame:
        return extract.raw_vertices(self._accepted())

    def _stage_links_raw(self) -> DataFrame:
        return extract.raw_links(self._accepted())

    def _stage_dump_rejects(self) -> DataFrame:
        rejected = self.table("page_facts").filter(~F.col("accepted")).select(
            "dump_file", "anchor_block", "local_off", "xml"
        )
        if self.inputs.pages_are_cut:
            return rejected.select("dump_file", F.col("local_off").alias("page_offset"), "xml")
        return dump.with_page_offsets(rejected, self.table("block_offsets"))

    def _stage_clicks_typed(self) -> DataFrame:
        return cs.typed_clicks(self.inputs.clickstream_lines)

    def _stage_clicks_external(self) -> DataFrame:
        return cs.external_visits(self.table("clicks_typed"))

    def _stage_clicks_link(self) -> DataFrame:
        return cs.link_clicks(self.table("clicks_typed"))

    def _stage_clickstream_rejects(self) -> DataFrame:
        return cs.clickstream_rejects(self.inputs.clickstream_lines)

    def _stage_vertices_categorised(self) -> DataFrame:
        return vertex_categories(self.table("vertices_raw"), self.table("categories"), self.tag_position)

    def _stage_vertices(self) -> DataFrame:
        totals = cs.click_totals(self.table("clicks_external"))
        return vertex_clicks(self.table("vertices_categorised"), totals)

    def _stage_edges(self) -> DataFrame:
        return edge_clicks(self.table("links_raw"), self.table("clicks_link"))

    def _stage_components(self) -> DataFrame:
        return connected_components(self.spark, self.table("vertices_raw"), self.table("links_raw"))

    def _stage_ranks(self) -> DataFrame:
        return pagerank(self.spark, self.table("vertices_categorised"), self.table("links_raw"), self.iterations, self.reset)

    def _stage_vertices_cc(self) -> DataFrame:
        return self.table("vertices").join(growing(self.table("components")), "id", "left")

    def _stage_vertices_final(self) -> DataFrame:
        return self.table("vertices_cc").join(growing(self.table("ranks")), "id", "left")

    def _stage_edges_final(self) -> DataFrame:
        e = self.table("edges")
        w = transition_weights(self.table("vertices"), e)
        return e.join(growing(w), ["src", "dst"], "left")


def open_built_graph(spark: SparkSession, root: str) -> Graph:
    """The final tables of the graph built under ``root``; raises unless a build there was finished."""
    sides = [posixpath.join(root, stage) for stage in ("vertices_final", "edges_final")]
    if not marks(spark, sides[0], ORIGIN_MARK) & marks(spark, sides[1], ORIGIN_MARK):
        raise FileNotFoundError(f"{root} has no finished graph")
    return Graph(*(spark.read.parquet(side) for side in sides))


def rebuild(build: GraphBuild) -> DataFrame:
    """Bring the finished graph under ``build.root`` up to date with ``build.inputs`` and tell which pages' visits changed.

    Returns ``id, before, after`` for every page of either graph whose ``clickstream`` differs,
    null standing for no data. Only stages whose inputs have changed run again.
    """
    spark, earlier = build.spark, fresh_folder(build.spark, "earlier-visits")
    # The old table is gone once the new one is written.
    open_built_graph(spark, build.root).vertices.select("id", F.col("clickstream").alias("before")).write.parquet(earlier)
    after = build.run().vertices.select("id", F.col("clickstream").alias("after"))
    both = spark.read.parquet(earlier).join(after, "id", "full")
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).select("id", "before", "after")


def important_links(g: Graph, minimum: float = 1.0) -> DataFrame:
    """The edges of a built graph between pages whose PageRank, rounded to six decimals, exceeds ``minimum``; 1 is the mean."""
    ranked = g.vertices.filter(F.round("pagerank", 6) > minimum)
    ends = [ranked.select(F.col("id").alias(e), F.col("pagerank").alias(f"{e}_pagerank")) for e in ("src", "dst")]
    found = g.edges.join(ends[0], "src").join(ends[1], "dst")
    return found.select("src", "dst", "internal_clickstream", "weight", "src_pagerank", "dst_pagerank")


def build_graph(
    spark: SparkSession,
    inputs: BuildInputs,
    root: str,
    resume: bool = True,
    **options,
) -> GraphBuild:
    """A :class:`GraphBuild` for ``inputs`` under ``root``; call ``.run()`` or ``.table(stage)``."""
    return GraphBuild(spark, root, inputs, resume=resume, **options)

