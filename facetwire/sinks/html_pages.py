"""Self-contained HTML report pages with a daily chart, panels, pictures and a listing.

Each row is rendered independently and then aggregated into pages. Sections longer than
`ROWS_PER_PAGE` are paginated, so no rows are dropped and no page gets too large for a task or a
browser. Reports are identified by `stem`, the page path without its extension.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from facetwire import folders
from facetwire.functions.formats import (
    MEDIA_HTML,
    escape_html,
    escaped,
    render_template,
)
from facetwire.operators.panels import PICTURES, Panel
from facetwire.operators.ranking import rank_all
from facetwire.scratch import materialize
from facetwire.task_files import is_file, replacing

ROWS_PER_PAGE = 10_000

STYLE = (
    "body{font:15px/1.4 sans-serif;max-width:70em;margin:auto;padding:1em;color:#222}"
    "main{display:grid;grid-template-columns:repeat(auto-fit,minmax(18em,1fr));gap:1em}"
    "section{border:1px solid #ccd;border-radius:4px;padding:0 1em 1em;overflow-wrap:anywhere}"
    "section:not(.table){grid-column:1/-1}h2{font-size:1.1em}table{width:100%}td+td{text-align:right}"
    "svg{width:100%;height:14em}rect{fill:#36a}img{max-width:20em}.pictures p{display:inline}"
)
PAGE = (
    '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>{title}</title><style>{style}</style></head>\n'
    "<body><h1>{title}</h1>\n<main>\n{sections}\n</main>\n<nav>{links}</nav></body></html>"
)
SECTION = '<section class="{kind}"><h2>{heading}</h2>\n{body}</section>'
TABLE_ROW = "<tr><td>{item}</td><td>{n}</td></tr>"
CHART_BAR = '<rect x="{rank}" y="-{n}" width="0.9" height="{n}"><title>{item}: {n}</title></rect>'
CHART = (
    '<svg role="img" viewBox="{first_rank} -{peak} {n_rows} {peak}" preserveAspectRatio="none">{rows}</svg>'
    "<p>{first_item} to {last_item}, at most {peak} a day</p>"
)
LINK = '<a href="{url}">{label}</a>'
FORWARDING_PAGE = '<!DOCTYPE html>\n<meta charset="utf-8"><meta http-equiv="refresh" content="0; url={url}">'


def _render_panel_rows(panels: DataFrame, layout: Sequence[Panel]) -> DataFrame:
    """Render each panel row as `html` (null if empty) and add its section's position and kind."""
    panel = col("panel")
    is_chart = panel.isin([p.title for p in layout if p.series])
    is_picture = panel == PICTURES.title
    html = (
        when(is_chart, render_template(CHART_BAR, item=escaped("item")))
        .when(is_picture, render_template(MEDIA_HTML, url=escape_html(col("item"))))
        .otherwise(render_template(TABLE_ROW, item=escaped("item")))
    )
    return panels.select(
        "stem",
        "title",
        array_position(lit([p.title for p in layout]), panel).alias("position"),
        panel.alias("heading"),
        when(is_chart, "chart")
        .when(is_picture, "pictures")
        .otherwise("table")
        .alias("kind"),
        "rank",
        "item",
        "n",
        html.alias("html"),
    )


def _build_listing_rows(entries: DataFrame, position: int) -> DataFrame:
    listing = materialize(entries.select("stem", "title", "heading", "order", "html"))
    ranked = rank_all(listing, ["stem"], ["order", "html"])
    return ranked.withColumns({"position": lit(position), "kind": lit("listing")})


def _page_path(page: Column) -> Column:
    return concat_ws(".", "stem", when(page > 1, page), lit("html"))


def _concat_ordered(order: str, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(order, text.alias("text"))))["text"], "\n"
    )


def _assemble_pages(rows: DataFrame, rows_per_page: int) -> DataFrame:
    page, kind = col("page"), col("kind")
    paginated = rows.withColumn("page", ceil(col("rank") / rows_per_page).cast("int"))
    sections = paginated.repartition("stem", "page").groupBy(
        "stem", "title", "page", "position", "heading", "kind"
    )
    aggregated = sections.agg(
        _concat_ordered("rank", col("html")).alias("rows"),
        F.min("rank").alias("first_rank"),
        F.count("*").alias("n_rows"),
        F.max("n").alias("peak"),
        F.min("item").alias("first_item"),
        F.max("item").alias("last_item"),
    )
    body = (
        when(col("rows") == "", "<p>Nothing to show.</p>")
        .when(
            kind == "chart",
            render_template(
                CHART, first_item=escaped("first_item"), last_item=escaped("last_item")
            ),
        )
        .when(kind == "table", render_template("<table>{rows}</table>"))
        .otherwise(col("rows"))
    )
    sections_html = _concat_ordered(
        "position", render_template(SECTION, body=body)
    ).alias("sections")
    pages = materialize(aggregated.groupBy("stem", "title", "page").agg(sections_html))

    def render_link(label: str, target_page: Column) -> Column:
        return render_template(
            LINK,
            url=substring_index(_page_path(target_page), "/", -1),
            label=lit(label),
        )

    pages_with_next = pages.select(
        "stem", (page - 1).alias("page"), lit(True).alias("continues")
    )
    prev_link = when(page > 1, render_link("previous", page - 1))
    next_link = when(col("continues"), render_link("next", page + 1))
    html = render_template(
        PAGE,
        title=escaped("title"),
        style=lit(STYLE),
        links=concat_ws(" ", prev_link, next_link),
    )
    return pages.join(pages_with_next, ["stem", "page"], "left").select(
        "stem",
        "page",
        _page_path(page).alias("path"),
        "title",
        html.alias("html"),
        "continues",
    )


def _publish(pages: DataFrame, site_dir: str) -> None:
    """Write each page to its path from the executors.

    Stale pages left by an earlier, longer report are replaced with redirects to the first page.
    """
    root = folders.get_qualified_path(pages.sparkSession, site_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            with replacing(f"{root}/{page['path']}") as file:
                file.write(f"{page['html']}\n".encode())
            for page_number in () if page["continues"] else count(page["page"] + 1):
                if not is_file(
                    stale_path := f"{root}/{page['stem']}.{page_number}.html"
                ):
                    break
                with replacing(stale_path) as file:
                    file.write(page["forwarding"].encode())
        yield from ()

    redirect = render_template(
        FORWARDING_PAGE, url=substring_index(_page_path(lit(1)), "/", -1)
    )
    pages.withColumn("forwarding", redirect).mapInArrow(
        write_partition, "nothing int"
    ).write.save(format="noop", mode="append")


def write_pages(
    panels: DataFrame,
    layout: Sequence[Panel],
    entries: DataFrame | None,
    site_dir: str,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Write `<site_dir>/<stem>.html` per report and return the stem, page, path, title and html of each file.

    `panels` holds the panel rows, with columns stem, title, panel, rank, item and n. `entries`
    holds the listing entries, with columns stem, title, heading, order and html.
    """
    rows = _render_panel_rows(panels, layout)
    if entries is not None:
        rows = rows.unionByName(
            _build_listing_rows(entries, len(layout) + 1), allowMissingColumns=True
        )
    pages = _assemble_pages(rows, rows_per_page)
    _publish(pages, site_dir)
    return pages.drop("continues")
