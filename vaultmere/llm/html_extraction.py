"""Main text extraction from web pages, using a wrapper inferred for each host.

Each task generalizes its input pages into partial wrappers, which are merged in a two-stage
aggregation, so every page contributes and no task processes more than a fraction of the largest
host. Pages are shuffled at most once, to join with their wrapper, and hot hosts are salted.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    xxhash64,
)

from vaultmere.llm.corpus import text_of, unique_column_name
from vaultmere.llm.html_tokens import tokenize
from vaultmere.llm.main_text import extract_article_text
from vaultmere.llm.workers import map_batches, ship_package
from vaultmere.llm.wrappers import (
    Term,
    from_json,
    generalize,
    build_page_wrapper,
    term_paths,
    to_json,
    prune_paths,
)
from vaultmere.operators.joins import skew_join
from vaultmere.session import task_count
from vaultmere.sources.scratch import materialize

_WRAPPER_SCHEMA = "host string, wrapper string"
_PARTIAL_WRAPPER_SCHEMA = f"{_WRAPPER_SCHEMA}, paths array<bigint>, pages array<bigint>"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_HOSTS_IN_MEMORY = 256
# A task flushes a partial wrapper once its path count exceeds the latest page's by more than this.
_PATHS_IN_MEMORY = 500


class _PartialWrapper:
    """A wrapper for a subset of a host's pages, with the page count for each path."""

    def __init__(self):
        self.wrapper: Term | None = None
        self.pages: Counter[int] = Counter()
        self.is_full = False

    def add(self, page: Term) -> None:
        paths = {path for _, path in term_paths(page)}
        self.pages.update(paths)
        self.wrapper = generalize(self.wrapper, page) if self.wrapper else page
        self.is_full = len(self.pages) - len(paths) > _PATHS_IN_MEMORY

    def as_row(self, host: str) -> dict:
        counts = {"paths": list(self.pages), "pages": list(self.pages.values())}
        return {"host": host, "wrapper": to_json(self.wrapper), **counts}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return `host` and `wrapper` (see `wrappers.from_json`) for each host in the `url` column.

    A wrapper keeps every term found in at least two of its host's pages, regardless of host size.
    Other terms are dropped once all pages are counted, as they add nothing beyond their own page.
    """

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _build_partial_wrappers(_iter_rows(batches))
        while chunk := list(islice(rows, _HOSTS_IN_MEMORY)):
            yield pa.RecordBatch.from_pylist(chunk)

    def merge_partials(rows: Iterable[tuple[str, str]]) -> Term:
        return reduce(generalize, (from_json(partial) for _, partial in rows))

    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            (host, merge_partials(rows))
            for host, rows in groupby(_iter_rows(batches), itemgetter(0))
        )
        while chunk := list(islice(merged, _HOSTS_IN_MEMORY)):
            yield _to_record_batch(chunk)

    host_pages = pages.select(
        _extract_host().alias("host"), text_of("html").alias("html")
    ).filter("host <> ''")
    wrappers = _drop_singleton_paths(
        map_batches(host_pages, build_partials, _PARTIAL_WRAPPER_SCHEMA)
    )
    salt = pmod(xxhash64("wrapper"), lit(isqrt(task_count(pages.sparkSession))))
    for keys in (["host", salt], ["host"]):
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(partitioned, merge_by_host, _WRAPPER_SCHEMA)
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add or replace `text` with the article in `html`, stripped of markup and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A null or empty page yields empty text. Pages with a null `url` or no wrapper for
    their host fall back to their own markup. Duplicate rows get the same text.
    """

    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        parse = lru_cache(_HOSTS_IN_MEMORY)(
            lambda wrapper: wrapper and from_json(wrapper)
        )
        texts = (
            extract_article_text(h.as_py(), parse(w.as_py()))
            for h, w in zip(htmls, wrapper_jsons)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    ship_package(pages.sparkSession)
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    lookup = wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    joined = skew_join(
        pages.withColumn(host_col, _extract_host()),
        lookup,
        host_col,
        "left",
        row_id=["url"],
    )
    text = arrow_udf(extract, "string")(text_of("html"), wrapper_col)
    return joined.withColumn("text", text).drop(host_col, wrapper_col)


def _extract_host() -> Column:
    return lower(regexp_extract(text_of("url"), _HOST_PATTERN, 1))


def _build_partial_wrappers(pages: Iterable[tuple[str, str]]) -> Iterator[dict]:
    partials: dict[str, _PartialWrapper] = {}
    for host, html in pages:
        if host not in partials and len(partials) == _HOSTS_IN_MEMORY:
            yield from (partial.as_row(name) for name, partial in partials.items())
            partials = {}
        if host not in partials:
            partials[host] = _PartialWrapper()
        partials[host].add(build_page_wrapper(tokenize(html))[0])
        if partials[host].is_full:
            yield partials.pop(host).as_row(host)
    yield from (partial.as_row(name) for name, partial in partials.items())


def _drop_singleton_paths(partials: DataFrame) -> DataFrame:
    """Prune paths that occur in only one of a host's pages from the partial wrappers."""

    def prune_row(host: str, serialized: str, singletons: list[int] | None) -> dict:
        wrapper = (
            to_json(prune_paths(from_json(serialized), set(singletons)))
            if singletons
            else serialized
        )
        return {"host": host, "wrapper": wrapper}

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (prune_row(*row) for row in _iter_rows(batches))
        while chunk := list(islice(rows, _HOSTS_IN_MEMORY)):
            yield pa.RecordBatch.from_pylist(chunk)

    partials = materialize(partials.withColumn("part", monotonically_increasing_id()))
    singleton_paths = (
        partials.select("host", "part", inline(arrays_zip("paths", "pages")))
        .groupBy("host", "paths")
        .agg(F.sum("pages").alias("pages"), F.min("part").alias("part"))
        .filter("pages = 1")
        .groupBy("part")
        .agg(collect_list("paths").alias("lone"))
    )
    joined = partials.join(singleton_paths, "part", "left").select(
        "host", "wrapper", "lone"
    )
    return map_batches(joined, prune_batches, _WRAPPER_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from (
            tuple(value.as_py() for value in row) for row in zip(*batch.columns)
        )


def _to_record_batch(wrappers: Iterable[tuple[str, Term]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"host": h, "wrapper": to_json(w)} for h, w in wrappers]
    )
