"""Plain-Python versions of the engine's rules, for checking Spark results on small tables.

They share no code with the library: record cutting uses ``re`` on whole file texts,
parsing uses ``xml.etree``, components use union-find and PageRank a dictionary
power iteration.
"""

from __future__ import annotations

import html
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb

TOPICS = [
    "culture", "geography", "health", "history", "human_activities", "mathematics",
    "nature", "people", "philosophy", "religion", "society", "technology",
]
DROPPED = ("User:", "User talk:", "Category:", "File:", "Image:")


def rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ("dump_blocks", "clickstream_lines", "category_lists", "graph_vertices", "graph_edges"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def records(tables_dir: str) -> list[tuple[str, int, str]]:
    files = rows(
        tables_dir,
        "SELECT dump_file, string_agg(text, '' ORDER BY block_no) FROM "
        "(SELECT DISTINCT dump_file, block_no, text FROM dump_blocks) GROUP BY 1",
    )
    out = []
    for f, s in files:
        for m in re.finditer(r"<page>.*?</page>", s, re.S):
            out.append((f, len(s[: m.start()].encode("utf-8")), m.group(0)))
    return out


def parse(xml: str):
    """``(title, namespace, text)`` or None for a rejected record."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    title = root.find("title")
    text = root.find("revision/text")
    if title is None or text is None:
        return None
    ns = root.find("ns")
    return (title.text or "", None if ns is None else (ns.text or ""), text.text or "")


def pages(tables_dir: str) -> list[tuple[str, str, str]]:
    return [p for p in (parse(x) for _, _, x in records(tables_dir)) if p is not None]


def strip_markup(text: str) -> str:
    text = re.sub(r"<!--.*?-->", "", text, flags=re.S)
    text = re.sub(r"<nowiki\s*>.*?</nowiki\s*>", "", text, flags=re.S)
    while True:
        new = re.sub(r"\{\{(?:(?!\{\{|\}\}).)*\}\}", "", text, flags=re.S)
        if new == text:
            return text
        text = new


def clean(t: str) -> str:
    t = " ".join(html.unescape(t).replace("_", " ").split())
    return t[:1].upper() + t[1:]


def links_of(text: str) -> list[str]:
    out = []
    for m in re.finditer(r"\[\[([^\[\]]*)\]\]", strip_markup(text)):
        t = clean(re.split(r"[|#]", m.group(1), maxsplit=1)[0])
        if t.startswith(":"):
            out.append(t[1:])
        elif t and not t.startswith(DROPPED):
            out.append(t)
    return out


def tags_of(text: str) -> list[str]:
    bodies = re.findall(r"\[\[Category:([^\n]*?)\]\]", text)
    return ",".join(bodies).split(",")


def redirect_of(text: str):
    m = re.match(r"\s*#redirect\s*\[\[([^\[\]]*)\]\]", text, re.I)
    if not m:
        return None
    t = clean(re.split(r"[|#]", m.group(1), maxsplit=1)[0])
    return t or None


def clicks(tables_dir: str) -> list[tuple[str, str, str, int]]:
    out = []
    for (line,) in rows(tables_dir, "SELECT line FROM clickstream_lines"):
        f = line.split("\t")
        if len(f) == 4 and re.fullmatch(r"[0-9]+", f[3]) and int(f[3]) < 2**63:
            out.append((f[0].replace("_", " "), f[1].replace("_", " "), f[2], int(f[3])))
    return out


def category_map(tables_dir: str) -> dict[str, str]:
    best: dict[str, int] = {}
    for lf, title in rows(tables_dir, "SELECT list_file, title FROM category_lists"):
        topic = lf[: -len("_depth4.csv")] if lf.endswith("_depth4.csv") else None
        if topic in TOPICS:
            i = TOPICS.index(topic)
            best[title] = min(best.get(title, i), i)
    return {k: TOPICS[i] for k, i in best.items()}


def components(ids: set[str], pairs) -> dict[str, str]:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        if s in ids and d in ids:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: min(members) for members in groups.values() for i in members}


def pagerank(ranked: set[str], pairs, iterations: int = 10, reset: float = 0.15) -> dict[str, float]:
    edges = {(s, d) for s, d in pairs if s in ranked and d in ranked}
    outdeg = defaultdict(int)
    for s, _ in edges:
        outdeg[s] += 1
    r = {v: 1.0 for v in ranked}
    for _ in range(iterations):
        acc = defaultdict(float)
        for s, d in edges:
            acc[d] += r[s] / outdeg[s]
        r = {v: reset + (1 - reset) * acc[v] for v in ranked}
    total = sum(r.values())
    return {v: x * len(r) / total for v, x in r.items()} if r else {}


def saved_graph(tables_dir: str):
    """``(vertices by id, edge clicks by pair)`` of the saved graph, cleaned."""
    v = {}
    for row in rows(tables_dir, "SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL"):
        assert row[0] not in v, "conflicting vertex rows"
        v[row[0]] = row
    e = {}
    for s, d, c in rows(tables_dir, "SELECT src, dst, internal_clickstream FROM graph_edges WHERE src IS NOT NULL"):
        prev = e.get((s, d))
        e[(s, d)] = c if prev is None else (prev if c is None else prev + c)
    return v, e


def build(tables_dir: str):
    """The built graph: ``(vertices, edges)`` as dictionaries keyed by id and by pair."""
    ps = pages(tables_dir)
    cmap = category_map(tables_dir)
    cl = clicks(tables_dir)
    ext = defaultdict(int)
    has_ext = set()
    for _, c, t, n in cl:
        if t == "external":
            ext[c] += n
            has_ext.add(c)
    link_clicks = defaultdict(int)
    for p, c, t, n in cl:
        if t == "link":
            link_clicks[(p, c)] += n
    verts = {}
    pairs = set()
    for title, ns, text in ps:
        tags = tags_of(text)
        tag = re.sub(r"\s", "_", tags[1]) if len(tags) >= 2 else None
        verts[title] = {
            "id": title, "redirect_title": redirect_of(text), "namespace": ns, "tags": tags, "tag": tag,
            "category": cmap.get(tag) if tag is not None else None,
            "clickstream": ext[title] if title in has_ext else None,
        }
        for d in links_of(text):
            pairs.add((title, d))
    ids = set(verts)
    comp = components(ids, pairs)
    ranked = {
        i for i, x in verts.items()
        if x["namespace"] == "0" and x["redirect_title"] is None and x["category"] is not None
    }
    pr = pagerank(ranked, pairs)
    for i, x in verts.items():
        x["component"] = comp[i]
        x["pagerank"] = pr.get(i)
    rp = {(s, d) for s, d in pairs if s in ranked and d in ranked}
    outdeg = defaultdict(int)
    for s, _ in rp:
        outdeg[s] += 1
    edges = {
        (s, d): {"internal_clickstream": link_clicks.get((s, d)), "weight": 1 / outdeg[s] if (s, d) in rp else None}
        for s, d in pairs
    }
    return verts, edges
