"""Extract the main text of web pages by comparing each with the nearest URLs on the same host.

Pages are parsed once and materialised. Pairing and alignment then operate on line hashes:

1. Duplicates and versions of a page form one cluster (``story``), represented by the page whose URL sorts first.
2. A range sort numbers the clusters by URL, and nearest neighbours (``partners``) are found per block.
   Blocks ignore host boundaries, so a very large host does not cause skew.
3. Each distinct page is aligned with its cluster's neighbours. The per-line results are joined back
   to the shard (``shelf``) that stores the page, so page text is never shuffled.
"""

from __future__ import annotations

import json
import zlib
from functools import partial
from itertools import compress
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from doorstep.llm.batches import run_slices, map_rows, map_texts
from doorstep.llm.html_lines import Outline, parse_outline
from doorstep.llm.page_diff import (
    Comparison,
    PageSketch,
    compare_sketches,
    contains,
    difference,
    hash_text,
    sketch_page,
)
from doorstep.llm.staging import map_groups, stage, stage_in_buckets
from doorstep.operators.keyed import keep_first, skew_aware_lookup
from doorstep.operators.sampling import number_rows

_URL_PATTERN = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)(?::\d*)?([^#]*)"
_PAGES_PER_BLOCK = 128
_PAGES_PER_SHARD = 1 << 13

_SKETCH_TYPE = "struct<name: long, lines: array<long>, readable: array<boolean>>"
_PARSED_TYPE = (
    f"struct<outline: binary, sketch: {_SKETCH_TYPE}, wording: long, story: long>"
)
_COMPARED_TYPE = "struct<partner_id: long, comparison: struct<partners: int, other_names: int, votes: array<int>>>"
_PARTNERS_TYPE = f"array<struct<page_id: long, sketch: {_SKETCH_TYPE}>>"
_PAIRED_TYPE = f"struct<host: string, story: long, digest: long, found: {_COMPARED_TYPE}, partners: {_PARTNERS_TYPE}>"
_EXTRACTED_TYPE = "struct<text: string, n_shared_lines: int>"


def _parse_page(html: bytes) -> tuple:
    """Return a page's compressed outline, sketch and, if it has text, content hash and cluster key.

    Pages share a cluster key (``story``) if they have the same text, or the same name and longest line.
    """
    outline = parse_outline(html.decode(errors="replace"))
    sketch = sketch_page(outline)
    content_hash = None
    cluster_key = None
    if readable_lines := list(compress(outline.lines, sketch.readable)):
        content_hash = hash_text(*readable_lines)
        cluster_key = (
            sketch.name ^ hash_text(max(readable_lines, key=len))
            if sketch.name
            else content_hash
        )
    return (
        zlib.compress(json.dumps(outline, ensure_ascii=False).encode(), 1),
        sketch,
        content_hash,
        cluster_key,
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page and split its URL into host and path, ignoring the scheme, port and fragment."""
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").alias("url"),
        lower(host).alias("host"),
        path.alias("path"),
        map_texts(
            "html", lambda: lambda texts: list(map(_parse_page, texts)), _PARSED_TYPE
        ).alias("parsed"),
    )
    return parsed.withColumn("number", monotonically_increasing_id()).selectExpr(
        "* EXCEPT (parsed)",
        "parsed.*",
        "xxhash64(parsed.sketch) AS digest",
        f"number div {_PAGES_PER_SHARD} AS shelf",
    )


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate pages within each host, dropping those with no host or no text.

    A host with a single cluster key is assumed to reuse one title, so it is clustered by content hash instead.
    """
    with_text = parsed.where("host != '' AND story IS NOT NULL").drop(
        "url", "outline", "number", "shelf"
    )
    distinct_pages = stage(
        keep_first(with_text, ["host", "digest"], ["path", "page_id"])
    )
    hosts = distinct_pages.groupBy("host").agg(
        expr("min(story) = max(story) AND min(wording) < max(wording) AS uniform")
    )
    flagged_pages = skew_aware_lookup(
        distinct_pages, stage(hosts.where("uniform")), ["host"]
    )
    return flagged_pages.withColumn("story", expr("IF(uniform, wording, story)")).drop(
        "uniform", "wording"
    )


def _align_with_partners(
    own: dict, partners: list[dict]
) -> tuple[int | None, Comparison]:
    page = PageSketch(**own)
    candidates = (
        (other["page_id"], PageSketch(**other["sketch"])) for other in partners
    )
    eligible = [
        (page_id, other) for page_id, other in candidates if not contains(other, page)
    ]
    return eligible[0][0] if eligible else None, compare_sketches(
        page, [other for _, other in eligible]
    )


def _nearest_by_url_path(pages: list[dict], page_idx: int, partners: int) -> list[dict]:
    page = pages[page_idx]
    window = range(
        max(0, page_idx - partners), min(len(pages), page_idx + partners + 1)
    )
    candidates = [pages[i] for i in sorted(window, key=lambda i: abs(i - page_idx))[1:]]
    same_host = (other for other in candidates if other["host"] == page["host"])
    return sorted(
        same_host, key=lambda other: -len(commonprefix([page["path"], other["path"]]))
    )[:partners]


def _pair_blocks(
    blocks: pa.RecordBatch, partners: int, paired: pa.DataType
) -> pa.RecordBatch:
    arrays = []
    for block_slice in run_slices(blocks["block"].to_numpy()):
        pages = blocks[block_slice].sort_by("position").to_pylist()
        rows = []
        for page_idx, page in enumerate(pages):
            if page["position"] // _PAGES_PER_BLOCK == page["block"]:
                nearest = _nearest_by_url_path(pages, page_idx, partners)
                result = (
                    {"partners": nearest}
                    if page["versions"] > 1
                    else {"found": _align_with_partners(page["sketch"], nearest)}
                )
                rows.append(page | result)
        arrays.append(pa.array(rows, paired))
    return pa.RecordBatch.from_struct_array(pa.concat_arrays(arrays))


def _pair_stories(distinct_pages: DataFrame, partners: int) -> DataFrame:
    """Return the comparison (``found``) for single-page clusters and the ``partners`` for multi-version ones.

    Blocks overlap so that neighbours are also found across block boundaries.
    """
    representatives = keep_first(
        distinct_pages,
        ["host", "story"],
        ["path", "page_id", "digest"],
        count_as="versions",
    )
    numbered = number_rows(representatives, ["host", "path", "page_id", "story"])
    first_block, last_block = (
        f"greatest(0, position + {offset}) div {_PAGES_PER_BLOCK}"
        for offset in (-partners, partners)
    )
    blocks = numbered.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    schema = DataType.fromDDL(_PAIRED_TYPE)
    return map_groups(
        blocks,
        "block",
        partial(_pair_blocks, partners=partners, paired=to_arrow_type(schema)),
        schema,
    )


def _compare_pages(parsed: DataFrame, partners: int) -> DataFrame:
    """Return one row per shard, with its comparison results collected into ``found`` in page order."""
    distinct_pages = _deduplicate_pages(parsed)
    paired = stage(_pair_stories(distinct_pages, partners))
    cluster_partners = paired.where("partners IS NOT NULL").select(
        "host", "story", "partners"
    )
    versions = skew_aware_lookup(
        distinct_pages, cluster_partners, ["host", "story"], "inner"
    )
    aligned = versions.select(
        "host",
        "digest",
        map_rows(_align_with_partners, _COMPARED_TYPE, "sketch", "partners").alias(
            "found"
        ),
    )
    comparisons = stage(
        aligned.unionByName(paired.where("partners IS NULL").select(aligned.columns))
    )
    page_results = skew_aware_lookup(
        parsed.select("shelf", "number", "host", "digest"),
        comparisons,
        ["host", "digest"],
    )
    sorted_results = sort_array(collect_list(struct("number", "found")))
    return page_results.groupBy("shelf").agg(sorted_results["found"].alias("found"))


def _extract_page_text(packed: bytes, comparison: dict | None) -> tuple[str, int]:
    outline = Outline(*json.loads(zlib.decompress(packed)))
    return difference(
        outline,
        (
            Comparison(**comparison)
            if comparison
            else compare_sketches(sketch_page(outline), [])
        ),
    )


def extract_main_text(pages: DataFrame, partners: int = 5) -> DataFrame:
    """Return one row per input row (``page_id``, ``url``, ``html``), with the main content in ``text``.

    Each page is compared with up to ``partners`` cluster representatives on the same host that share
    the longest URL path prefix with it. ``partner_id`` is the nearest one, and ``n_shared_lines`` is
    the number of lines the comparison removed. Pages without text are never used as partners.

    Null pages, empty pages and pages without an article yield empty text. Duplicate rows and other
    copies of a page are never used as its partners and keep their text. A page with no partners, such
    as one with a null URL, is cleaned using only its markup. Ties between partners are broken by distance
    in URL order, then by the earlier URL. Null ids are passed through, other columns are ignored, and
    there is no page length limit. HTML truncated inside a tag or comment keeps the preceding text.
    Empty input returns no rows.
    """
    if partners < 1:
        raise ValueError("partners must be at least 1")
    parsed = stage_in_buckets(_parse_pages(pages), "shelf")
    extracted = map_rows(
        _extract_page_text, _EXTRACTED_TYPE, "outline", "found.comparison"
    ).alias("extracted")
    return (
        parsed.join(_compare_pages(parsed, partners), "shelf", "left")
        .withColumn("found", expr(f"found[int(number % {_PAGES_PER_SHARD})]"))
        .select("page_id", "url", "found.partner_id", extracted)
        .select(
            "page_id", "url", "extracted.text", "partner_id", "extracted.n_shared_lines"
        )
    )
