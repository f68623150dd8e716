"""Wikitext rules as built-in Spark column expressions (JVM-side, inside codegen).

Links are read straight from the wikitext: comments, ``<nowiki>`` sections and
templates are stripped, then every innermost ``[[...]]`` is a link whose target runs
to the first ``|`` or ``#``. Targets are cleaned the way MediaWiki normalises titles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkgraph.functions.entities import html_unescape

# Link targets dropped unless written with a leading colon (user pages, categories, media).
DROPPED_PREFIXES = ("User:", "User talk:", "Category:", "File:", "Image:")

COMMENT = r"(?s)<!--.*?-->"
NOWIKI = r"(?s)<nowiki\s*>.*?</nowiki\s*>"
# An innermost template: {{ ... }} holding no other {{ or }} (possessive, no backtracking).
INNER_TEMPLATE = r"\{\{(?:[^{}]++|\{(?!\{)|\}(?!\}))*+\}\}"
LINK = r"\[\[([^\[\]]*)\]\]"
CATEGORY_TAG = r"\[\[Category:([^\n]*?)\]\]"
REDIRECT = r"(?i)^\s*#redirect\s*\[\[([^\[\]]*)\]\]"


def strip_markup(text: Column) -> Column:
    """Remove comments, ``<nowiki>`` sections and templates, however deeply nested.

    Each regex pass runs only on texts that still hold its opening marker. Innermost
    templates go first; the passes end when one changes nothing or no marker is left.
    """
    def unless_absent(t: Column, marker: str, pattern: str) -> Column:
        return F.when(t.contains(marker), F.regexp_replace(t, pattern, "")).otherwise(t)

    # One-element arrays compute a text once for all its uses.
    out = F.transform(F.array(unless_absent(text, "<!--", COMMENT)), lambda t: unless_absent(t, "<nowiki", NOWIKI))

    def one_level(state: Column) -> Column:
        shorter = F.array(F.regexp_replace(state["t"], INNER_TEMPLATE, ""))
        states = F.transform(
            shorter, lambda t: F.struct(t.alias("t"), (t.contains("{{") & (t != state["t"])).alias("more"))
        )
        return F.when(state["more"], states[0]).otherwise(state)

    # Templates cannot nest deeper than there are opening markers.
    most = ((F.length(text) - F.length(F.replace(text, F.lit("{{"), F.lit("")))) / 2).cast("int")
    start = F.transform(out, lambda t: F.struct(t.alias("t"), t.contains("{{").alias("more")))[0]
    passes = F.array_repeat(F.lit(0), F.coalesce(most, F.lit(0)))
    return F.aggregate(passes, start, lambda state, _: one_level(state), lambda state: state["t"])


def link_target(body: Column) -> Column:
    """The part of a link body before the first ``|`` or ``#``."""
    return F.substring_index(F.substring_index(body, "|", 1), "#", 1)


def clean_titles(raw: Column) -> Column:
    """Titles of an array: decode entities, ``_`` to space, collapse white space, trim, upper-case the first character.

    Each step is a pass of its own, so that a title is computed once for all its uses in the next.
    """
    spaced = F.transform(F.transform(raw, html_unescape), lambda t: F.replace(t, F.lit("_"), F.lit(" ")))
    trimmed = F.transform(spaced, lambda t: F.trim(F.regexp_replace(t, r"(?U)\s+", " ")))
    return F.transform(trimmed, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))


def clean_title(raw: Column) -> Column:
    """One title, cleaned as by :func:`clean_titles`."""
    return clean_titles(F.array(raw))[0]


def link_targets(text: Column) -> Column:
    """Cleaned targets of every internal link occurrence in page order, as an array.

    User, category and media links are dropped unless written with a leading colon,
    which is then removed; empty targets (section links) are dropped.
    """
    bodies = F.regexp_extract_all(strip_markup(text), F.lit(LINK), 1)
    cleaned = clean_titles(F.transform(bodies, link_target))

    def keep(t: Column) -> Column:
        dropped = t == ""
        for prefix in DROPPED_PREFIXES:
            dropped = dropped | t.startswith(prefix)
        return t.startswith(":") | ~dropped

    kept = F.filter(cleaned, keep)
    return F.transform(kept, lambda t: F.when(t.startswith(":"), F.substring(t, 2, 1 << 30)).otherwise(t))


def category_tags(text: Column, clean: bool = False) -> Column:
    """Bodies of every ``[[Category:...]]`` in order, joined by commas and split again.

    Sort keys, underscores and repeats are kept; a page without tags gets ``[""]``.
    With ``clean`` the tags are the category names themselves: no comma splitting,
    sort keys after ``|`` dropped, ``_`` as space, trimmed, and ``[]`` without tags.
    """
    bodies = F.regexp_extract_all(text, F.lit(CATEGORY_TAG), 1)
    if clean:
        names = F.transform(bodies, lambda b: F.trim(F.translate(F.regexp_extract(b, r"^([^|]*)", 1), "_", " ")))
        return F.filter(names, lambda n: n != "")
    return F.split(F.array_join(bodies, ","), ",", -1)


def redirect_target(text: Column) -> Column:
    """Cleaned target of a ``#REDIRECT [[...]]`` page, null for other pages or empty targets."""
    body = F.regexp_extract(text, REDIRECT, 1)
    is_redirect = F.regexp_like(text, F.lit(REDIRECT))
    target = clean_title(link_target(body))
    return F.when(is_redirect & (target != ""), target)


def primary_tag(tags: Column, position: int = 2) -> Column:
    """The tag at ``position`` (1-based) with every white-space character turned into ``_``."""
    return F.regexp_replace(F.try_element_at(tags, F.lit(position)), r"(?U)\s", "_")


def namespace_label(namespace: Column) -> Column:
    """Readable name of a namespace number held as text."""
    return (
        F.when(namespace == "0", "Article")
        .when(namespace == "4", "Wikipedia")
        .when(namespace == "6", "File")
        .when(namespace == "8", "MediaWiki")
        .otherwise("has-no-namespace")
    )
