"""Per-topic subcategory lists and the subcategory → topic map.

Each topic has one list file ``<topic>_depth4.csv`` with a ``title`` column. A
subcategory listed under several topics takes the first topic in the fixed order.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The twelve topics, in the order that decides which topic a shared subcategory gets.
TOPICS = (
    "culture",
    "geography",
    "health",
    "history",
    "human_activities",
    "mathematics",
    "nature",
    "people",
    "philosophy",
    "religion",
    "society",
    "technology",
)
LIST_SUFFIX = "_depth4.csv"

LIST_COLUMNS = "number STRING, title STRING, pageid STRING, namespace STRING, length STRING, touched STRING"


def topic_priority():
    """Position of a topic in :data:`TOPICS` as a literal map (topic → 0-based rank)."""
    return F.create_map(*[x for i, t in enumerate(TOPICS) for x in (F.lit(t), F.lit(i))])


def category_scan(lists: DataFrame) -> DataFrame:
    """``sub_category, category``: every listed title labelled with its list's topic.

    Rows of files that are not one of the twelve topic lists give no row.
    """
    topic = F.regexp_extract(F.col("list_file"), r"^(.*)" + LIST_SUFFIX.replace(".", r"\.") + "$", 1)
    return lists.select(F.col("title").alias("sub_category"), topic.alias("category")).filter(
        F.col("category").isin(*TOPICS)
    )


def read_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve headed CSV lists of a folder as ``list_file, title, ...`` rows.

    A list can also be a folder of part files. Quotes inside values are doubled.
    """
    paths = [posixpath.join(folder, f"{t}{LIST_SUFFIX}") for t in TOPICS]
    df = spark.read.csv(paths, header=True, schema=LIST_COLUMNS, enforceSchema=False, escape='"', multiLine=True)
    return df.withColumn("list_file", F.regexp_extract(F.input_file_name(), rf"([^/]*{re.escape(LIST_SUFFIX)})(/[^/]*)?$", 1))


def map_categories(scan: DataFrame) -> DataFrame:
    """``sub_category, category``: one topic per subcategory, the first in topic order."""
    ranked = scan.select("sub_category", F.struct(topic_priority()[F.col("category")].alias("p"), "category").alias("t"))
    return ranked.groupBy("sub_category").agg(F.min("t")["category"].alias("category"))


def category_conflicts(scan: DataFrame) -> DataFrame:
    """Subcategories listed under two or more topics: ``sub_category, topics, chosen``."""
    ranked = scan.select("sub_category", F.struct(topic_priority()[F.col("category")].alias("p"), "category").alias("t"))
    grouped = ranked.groupBy("sub_category").agg(F.array_sort(F.collect_set("t")).alias("ts"))
    return grouped.filter(F.size("ts") >= 2).select(
        "sub_category",
        F.transform("ts", lambda t: t["category"]).alias("topics"),
        F.col("ts")[0]["category"].alias("chosen"),
    )


# Reference SQL: list rows labelled by topic, the first topic in the fixed order per title.
_TOPIC_LIST = "[" + ", ".join(f"'{t}'" for t in TOPICS) + "]"
_SCAN = f"""S AS (SELECT title AS sub_category, regexp_extract(list_file, '^(.*)_depth4\\.csv$', 1) AS category
  FROM category_lists WHERE regexp_extract(list_file, '^(.*)_depth4\\.csv$', 1) IN (SELECT unnest({_TOPIC_LIST})))"""
CATEGORY_SCAN_SQL = f"WITH {_SCAN}\nSELECT sub_category, category FROM S"
MAP_CATEGORIES_SQL = f"""WITH {_SCAN}
SELECT sub_category, arg_min(category, list_position({_TOPIC_LIST}, category)) AS category FROM S GROUP BY 1"""
CATEGORY_CONFLICTS_SQL = f"""WITH {_SCAN},
D AS (SELECT DISTINCT sub_category, category, list_position({_TOPIC_LIST}, category) AS p FROM S)
SELECT sub_category, list(category ORDER BY p) AS topics, arg_min(category, p) AS chosen
FROM D GROUP BY sub_category HAVING COUNT(*) >= 2"""
