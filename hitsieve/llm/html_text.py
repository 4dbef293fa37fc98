"""Extract the main text of web pages using per-host wrapper induction.

The first pass aligns all pages of a host into one union-free regular expression
(:mod:`~hitsieve.llm.wrappers`). Pages with the same shape are combined map-side, and shapes are then aligned
by tree aggregation, so a skewed host with a third of the pages is spread over many tasks. The alignment
order depends only on the shapes. The second pass aligns each page with its host's wrapper and keeps the
article's slots (:mod:`~hitsieve.llm.main_region`). A wrapper stores every slot of its host along with its
counts, so its size grows with the variety of the host's markup.

Null or empty HTML produces an empty string. A page whose URL has no host is processed using only its own
markup. Every input row produces one output row, even if its id is null or duplicated, and pages are never
truncated. Only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from hitsieve.llm.expressions import text_or_empty
from hitsieve.llm.main_region import find_main_blocks, has_varying_text
from hitsieve.llm.markup import read_page
from hitsieve.llm.words import rebatch_by_size
from hitsieve.llm.wrappers import (
    Term,
    WrapperIndex,
    align,
    from_json,
    get_shape,
    to_json,
)
from hitsieve.operators.components import iterate_rows
from hitsieve.operators.joins import lookup_join
from hitsieve.sources.scratch import materialize

BLOCK_BYTES = 16 * 1024 * 1024
# Number of groups per host at each level of the tree aggregation.
GROUPS_PER_HOST = (1024, 32, 1)
# Wrappers up to this size are joined to every page. Larger ones are sent once per bucket of their host's pages.
ATTACHED_BYTES = 16 * 1024
PAGES_PER_SHARE = 500

_PARTIAL = pa.schema({"host": pa.string(), "part": pa.int64(), "wrapper": pa.string()})
_PARTIAL_COLUMNS = "host string, part long, wrapper string"
_TEXT_COLUMNS = "page_id long, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, serialized as JSON."""

    def combine_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BLOCK_BYTES, "html"):
            shapes: dict[tuple, Term] = {}
            for host, html in iterate_rows([batch]):
                page, _ = read_page(html)
                key = host, get_shape(page)
                shapes[key] = align(shapes[key], page) if key in shapes else page
            yield _build_partials_batch(
                (host, _hash_shape(shape), term)
                for (host, shape), term in shapes.items()
            )

    def align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge_partials(rows: Iterable[tuple]) -> Term:
            parts = (
                reduce(align, (from_json(row[3]) for row in run))
                for _, run in groupby(rows, itemgetter(2))
            )
            return reduce(align, parts)

        groups = (
            (*key, merge_partials(rows))
            for key, rows in groupby(iterate_rows(batches), itemgetter(0, 1))
        )
        yield from rebatch_by_size(
            (_build_partials_batch([group]) for group in groups), BLOCK_BYTES, "wrapper"
        )

    host_pages = pages.select(
        _extract_host(), text_or_empty("html").alias("html")
    ).filter("host != ''")
    partials = host_pages.mapInArrow(combine_by_shape, _PARTIAL_COLUMNS)
    for num_groups in GROUPS_PER_HOST:
        grouped = partials.select(
            "host", (col("part") % num_groups).alias("group"), "part", "wrapper"
        )
        ordered = grouped.repartition("host", "group").sortWithinPartitions(
            "host", "group", "part"
        )
        partials = ordered.mapInArrow(align_groups, _PARTIAL_COLUMNS)
    return materialize(partials.select("host", "wrapper"), "wrappers")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, one block per line. Hosts may lack a wrapper."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BLOCK_BYTES // 4, "html"):
            encoded, texts = batch["wrapper"].dictionary_encode(), []
            parsed_wrappers = [
                from_json(wrapper_json)
                for wrapper_json in encoded.dictionary.to_pylist()
            ]
            for html, wrapper_id in zip(
                batch["html"].to_pylist(), encoded.indices.to_pylist()
            ):
                page, blocks = read_page(html)
                block_ids = find_main_blocks(
                    page
                    if wrapper_id is None
                    else align(parsed_wrappers[wrapper_id], page)
                )
                texts.append("\n".join([blocks[i] for i in block_ids]))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        _extract_host(),
        text_or_empty("html").alias("html"),
    )
    is_large = octet_length("wrapper") > ATTACHED_BYTES
    if wrappers.filter(is_large).isEmpty():
        return lookup_join(rows, wrappers, "host", "left").mapInArrow(
            extract_partition, _TEXT_COLUMNS
        )

    lookup = wrappers.select(
        "host",
        when(~is_large, col("wrapper")).alias("wrapper"),
        is_large.alias("is_large"),
    )
    joined = lookup_join(rows, materialize(lookup, "wrappers"), "host", "left")
    texts = joined.filter("is_large IS NOT TRUE").mapInArrow(
        extract_partition, _TEXT_COLUMNS
    )
    return texts.union(
        _extract_in_buckets(
            joined.filter("is_large").select(*rows.columns), wrappers.filter(is_large)
        )
    )


def _extract_in_buckets(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by hashing each host's pages into buckets, each preceded by a wrapper-only header row."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, wrapper_json in zip(batch["html"], batch["wrapper"]):
                if wrapper_json.is_valid:
                    index = WrapperIndex(from_json(wrapper_json.as_py()))
                    host_text_varies = has_varying_text(index.term)
                else:
                    page, blocks = read_page(html.as_py())
                    block_ids = find_main_blocks(
                        align(index.for_page(page), page), host_text_varies
                    )
                    texts.append("\n".join([blocks[i] for i in block_ids]))
            page_keys = batch.select(["page_id", "url"]).filter(
                batch["wrapper"].is_null()
            )
            yield page_keys.append_column("text", pa.array(texts, pa.string()))

    counts = materialize(
        rows.groupBy("host").agg(ceil(count("*") / PAGES_PER_SHARE).alias("shares")),
        "shares",
    )
    bucket = pmod(xxhash64("page_id", "url", "html"), "shares")
    bucketed = lookup_join(rows, counts, "host").withColumn("share", bucket)
    headers = wrappers.join(counts, "host").withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    combined = bucketed.unionByName(headers, allowMissingColumns=True).repartition(
        "host", "share"
    )
    return combined.sortWithinPartitions("host", "share", isnull("wrapper")).mapInArrow(
        extract_partition, _TEXT_COLUMNS
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract("url", host_pattern, 1)).alias("host")


def _hash_shape(shape: tuple) -> int:
    return xxhash.xxh64_intdigest(repr(shape)) >> 1


def _build_partials_batch(rows: Iterable[tuple[str, int, Term]]) -> pa.RecordBatch:
    records = [(host, part, to_json(wrapper)) for host, part, wrapper in rows]
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(_PARTIAL)))
