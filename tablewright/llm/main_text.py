"""The main text of web pages, found by comparing each page with its nearest neighbour.

Pages of a host are ordered by URL path. The text lines of a page are aligned with those
of the neighbour whose path is most alike (longest common subsequence); lines that both
pages show in the same order belong to the site and go. A copy of the page is no neighbour,
as it would share every line. Markup then decides what the
comparison can't: an article that another page repeats stays, and an advert or comment
that only one page shows goes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.html import Block, read_page
from tablewright.llm.urls import url_host, url_path
from tablewright.sources.tables import read_table


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    places = dict.fromkeys(b, 0)
    rows = [i for i, line in enumerate(a) if line in places]
    mine = {a[i] for i in rows}
    n = 0
    for line in b:
        if line in mine:
            places[line] |= 1 << n
            n += 1
    # Bit j of a row is 0 where taking line j of b makes the subsequence longer.
    full = (1 << n) - 1
    table = [full]
    for i in rows:
        row = table[-1]
        both = row & places[a[i]]
        table.append(((row + both) | (row - both)) & full)
    found, i, j = set(), len(rows), n
    while i and j:
        if table[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if table[i] >> (j - 1) & 1:
                found.add(rows[i])
                j -= 1
    return found


def main_blocks(page: list[Block], neighbour: list[Block]) -> list[str]:
    """The blocks of the page's main text, in page order."""
    shared = shared_lines([x.text for x in page], [x.text for x in neighbour])
    marked = any(x.article and not x.furniture for x in page)
    return [x.text for i, x in enumerate(page) if not x.furniture and (x.article if marked else i not in shared)]


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one space;
    blocks are joined by an empty line. Null and empty pages have an empty text. A page
    without another page of its host beside it is read by its markup alone. Pages are dealt
    to tasks in ranges of host and path, so a large host is spread over many tasks; the
    page at the edge of a range is compared with its neighbour inside the range. Pages in a
    row with the same lines are copies: each is compared with the nearest other page.
    """
    chosen = pages.select(
        F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), F.col(f"`{html}`").cast("string").alias("html")
    )
    placed = chosen.withColumns({"host": url_host("url"), "path": url_path("url")})
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    kind = chosen.schema["page_id"].dataType

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, host, path = (column[i].as_py() for column in batch.columns)
                yield page_id, url, host, path, read_page(html).blocks

    def likeness(a: tuple | None, b: tuple | None) -> int:
        return -1 if a is None or b is None or a[2] != b[2] else len(os.path.commonprefix([a[3], b[3]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size, schema = [], 0, None
        before = None
        done: tuple = (None, None, "")  # blocks, neighbour's blocks and text of the last page

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True), schema, strict=True)], names=["page_id", "url", "text"])

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for x in batches:
                schema = [x.schema.field(0).type, pa.string(), pa.string()]
                yield x

        pages = rows(typed())
        page = next(pages, None)
        while page is not None:
            copies, lines = [page], [x.text for x in page[4]]
            after = next(pages, None)
            while after is not None and after[2] == page[2] and [x.text for x in after[4]] == lines:
                copies.append((*after[:4], page[4]) if after[4] == page[4] else after)
                after = next(pages, None)
            for copy in copies:
                nearest = before if likeness(copy, before) >= likeness(copy, after) else after
                other = nearest[4] if likeness(copy, nearest) >= 0 else None
                if done[0] is not copy[4] or done[1] is not other:
                    done = copy[4], other, "\n\n".join(main_blocks(copy[4], other or []))
                made.append((copy[0], copy[1], done[2]))
                size += len(done[2])
                if size > 1 << 21:
                    yield batch()
                    made, size = [], 0
            before, page = copies[-1], after
        if made:
            yield batch()

    return ordered.mapInArrow(run, f"page_id {kind.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
