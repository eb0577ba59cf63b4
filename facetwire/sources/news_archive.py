"""Reader for the raw news archive: one XML item per line, plain or compressed, in `<yyyy>/<mm>/<dd>.gz`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_xml,
    get,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

from facetwire.functions.dates import is_undated, publication_day
from facetwire.functions.text import clean_news_field, strip_html
from facetwire.operators.columns import with_column_evaluated_once
from facetwire.sources import lines as files

NEWS_FIELDS = (
    "language",
    "source",
    "category",
    "pub_date",
    "title",
    "link",
    "description",
)

# Child elements to parse from each item. They are read as arrays because we need the first
# occurrence of a repeated element, and Spark keeps the last for scalar fields.
ITEM_CHILDREN = (
    "title",
    "description",
    "pubDate",
    "link",
    "rss_source",
    "rss_language",
    "rss_category",
)
ITEM_XML_SCHEMA = (
    ", ".join(f"{child} array<string>" for child in ITEM_CHILDREN) + ", _unread string"
)
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_unread",
}

# Patterns for the content XML allows around the root element, and for a line shaped like a single root.
_XML_MISC_PATTERN = r"(?:[ \t\r\n]|<\?.*?\?>|<!--.*?-->)*+"
_PROLOG_PATTERN = rf"{_XML_MISC_PATTERN}(?:<!DOCTYPE[^>]*>{_XML_MISC_PATTERN})?"
_ATTRIBUTES_PATTERN = r"""(?:[^<>"'/]++|"[^"]*+"|'[^']*+')*+"""
SINGLE_ROOT_PATTERN = rf"(?s)\A\x{{feff}}?({_PROLOG_PATTERN})<([^\s/>]++)(?:({_ATTRIBUTES_PATTERN}/>)|(.*</)\2\s*>){_XML_MISC_PATTERN}\z"
# Matches a CDATA section, or a tag that differs from one of `ITEM_CHILDREN` only in case.
_CHILD_TAG_PATTERN = "|".join(ITEM_CHILDREN)
CDATA_OR_MISCASED_TAG_PATTERN = rf"(?s)<(?:(!\[CDATA\[.*?\]\]>)|(/?+)(?!(?:{_CHILD_TAG_PATTERN})[\s/>])((?iu:{_CHILD_TAG_PATTERN}))(?=[\s/>]))"


def read_news_lines(
    spark: SparkSession, root: str, period: tuple[str, str, str] | None = None
) -> DataFrame:
    """Read raw lines from the whole archive, or from a single (yyyy, mm, dd or *) period.

    Rebalancing is skipped because deduplication already shuffles the lines before parsing.
    """
    patterns = (
        [files.period_glob(root, *period)]
        if period
        else files.archive_globs(spark, root)
    )
    return files.read_lines(spark, patterns, deal_out=False).withColumn(
        "file_day", files.parse_file_day()
    )


def distinct_file_days(lines: DataFrame) -> DataFrame:
    """Return the distinct `file_day` values, including those of empty files if the lines come from an archive."""
    if "file" in lines.columns:
        return (
            files.list_input_files(lines)
            .select(files.parse_file_day().alias("file_day"))
            .distinct()
        )
    return lines.select("file_day").distinct()


def _mask_miscased_tags(line: Column) -> Column:
    """Rename tags like <Title> to <TitleTitle> so that Spark ignores them instead of matching <title>."""
    return regexp_replace(line, CDATA_OR_MISCASED_TAG_PATTERN, "<$1$2$3$3")


def _normalize_xml_root(line: Column) -> Column:
    """Rewrite the line so that Spark must parse all of it, or return null if it has no single root.

    Spark stops parsing when the root element closes. In a typical line only the last tag can
    close it. Otherwise the first and last tags are renamed, so that a root that closes early
    causes a parse error instead of a truncated item.
    """
    before_closing_tag = substring_index(line, "</item", 1)
    is_simple_item = line.startswith("<item>") & (
        concat(before_closing_tag, lit("</item>")) == line
    )
    with_renamed_root = regexp_replace(
        line, SINGLE_ROOT_PATTERN, "$1<$2.root$3$4$2.root>"
    )
    return when(is_simple_item, line).when(
        line.rlike(SINGLE_ROOT_PATTERN), with_renamed_root
    )


def _child_text(tag: str) -> Column:
    """Return the text of the item's first `tag` child: an empty string if absent, null if present but empty."""
    texts = col("item")[tag]
    return when(texts.isNull(), "").otherwise(nullif(get(texts, 0), lit("")))


def parse_news_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into the cleaned `NEWS_FIELDS`, setting `problem` and `bad_line` for invalid lines.

    `undated` flags items with no publication date. Their pub_date falls back to `file_day` if that
    column exists. A date that is present but unparseable is always null.
    """
    line, item = col("line"), col("item")
    problem = when(line == "", files.EMPTY).when(
        item.isNull() | item["_unread"].isNotNull(), files.MALFORMED
    )
    undated = is_undated(_child_text("pubDate"))
    fallback_date = col("file_day") if "file_day" in lines.columns else lit(None)
    parsed = from_xml(
        _mask_miscased_tags(_normalize_xml_root(line)), ITEM_XML_SCHEMA, XML_OPTIONS
    )
    return with_column_evaluated_once(lines, "item", parsed).select(
        *lines.drop("line").columns,
        _child_text("rss_language").alias("language"),
        _child_text("rss_source").alias("source"),
        _child_text("rss_category").alias("category"),
        when(undated, fallback_date)
        .otherwise(publication_day(_child_text("pubDate")))
        .alias("pub_date"),
        clean_news_field(_child_text("title")).alias("title"),
        _child_text("link").alias("link"),
        clean_news_field(strip_html(_child_text("description"))).alias("description"),
        undated.alias("undated"),
        problem.alias("problem"),
        when(problem.isNotNull(), line).alias("bad_line"),
    )


def decode_news(lines: DataFrame) -> DataFrame:
    """Return one parsed row per well-formed line, including duplicates."""
    return files.filter_valid_lines(parse_news_lines(lines))


def deduplicate_daily_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each file_day, keeping the minimum `file` path if that column exists."""
    if "file" in lines.columns:
        return lines.groupBy("file_day", "line").agg(F.min("file").alias("file"))
    return lines.select("file_day", "line").distinct()


def daily_news(lines: DataFrame) -> DataFrame:
    """Parse news items, deduplicating lines within each day but not across days."""
    return decode_news(deduplicate_daily_lines(lines.drop("file")))
