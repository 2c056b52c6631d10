"""How the vocabulary of each source differs from others in its language.

Workers count terms with Arrow kernels alone: texts are lower-cased, split at everything but letters,
encoded as dictionary indexes and counted by hash grouping.  Spark adds up these partial counts.
The merged counts are written as columnar shards, one row a term with its counts by source, from
which the divergences are computed, again a shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from olapkit.llm.common import save, slices

#: What separates terms: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 2 << 20
#: Distinct terms by source that a worker adds up before it passes them on.
HELD_ROWS = 400_000
#: Numbers in a block of terms by sources.
BLOCK = 1 << 19
#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000


def count_slice(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term by language and source, and the rows it occurs in; a row without
    terms counts for its group with a null term."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    row, term = pc.list_parent_indices(lists), pc.list_flatten(lists).dictionary_encode()
    empty = pc.index_in(pa.scalar("", pa.string()), term.dictionary).as_py()
    code = term.indices
    if empty is not None:
        told = pc.not_equal(code, empty)
        row, code = row.filter(told), code.filter(told)
    own = pa.table({"row": row, "code": code}).group_by(["row", "code"]).aggregate([([], "count_all")])
    groups = pa.table({"lang": batch["lang"], "source": batch["source"]})
    terms = groups.take(own["row"]).append_column("term", term.dictionary.take(own["code"].combine_chunks()))
    terms = terms.append_column("n", own["count_all"]).append_column("docs", pa.array(np.ones(len(own), np.int64)))
    groups = groups.group_by(["lang", "source"]).aggregate([])
    nothing = pa.array(np.zeros(len(groups), np.int64))
    groups = (groups.append_column("term", pa.nulls(len(groups), pa.string()))
              .append_column("n", nothing).append_column("docs", nothing))
    return add_up([terms, groups])


def add_up(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(
        ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of each language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, limit=SLICE_BYTES):
            held.append(count_slice(batch))
            size += len(held[-1])
            if size > HELD_ROWS:
                held = [add_up(held)]
                size = len(held[0])
                if size > HELD_ROWS / 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from add_up(held).to_batches()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def whole_part(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``PARTS * count // total`` without overflow, for counts up to the total: long division by
    three digits at a time."""
    rest = count + 0 * total
    result = 0 * rest
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // total
        rest = rest % total
    return result


def divergences(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    The terms of a language are those in at least ``min_docs`` of its documents.  A source gives each
    of them the probability 1 + floor(10^9 (count + 1) / (total + terms)).  With p of the source and q
    of what it is compared with, a term differs by floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair`` has the sum over all
    terms against each other source of the language; part ``term`` the terms more probable in the
    source than in the whole language, up to rank ``top_terms``.  Ranks go by falling value, then by
    item.  Null texts, languages and sources count as empty strings.  A source without terms is
    compared all the same; a language without terms has value 0 for all its pairs.

    Totals by source are sent to all workers: a few numbers for each source, where the result has a
    row for each pair of them."""
    counted = (count_terms(docs).groupBy("lang", "source", "term")
               .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    shards = save(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"),
                                                      F.collect_list(F.struct("source", "n")).alias("counts"))
                  .where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"), "terms")
    totals = (shards.select("lang", "term", F.explode("counts").alias("own")).groupBy("lang", "own.source")
              .agg(F.sum("own.n").alias("n")).toArrow().to_pylist())
    sizes = dict(shards.where("term is not null").groupBy("lang").count().toArrow().to_pandas().itertuples(index=False))
    languages: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for lang in dict.fromkeys(r["lang"] for r in totals):
        own = [r for r in totals if r["lang"] == lang]
        languages[lang] = [r["source"] for r in own], np.array([r["n"] for r in own], np.int64), int(sizes.get(lang, 0))
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                sources, total, size = shared.value[lang]
                own = batch.filter(pc.and_(pc.equal(batch["lang"], lang), pc.is_valid(batch["term"])))
                step = max(1, BLOCK // len(sources))
                for start in range(0, own.num_rows, step):
                    part = own.slice(start, step)
                    counts = count_matrix(part["counts"], sources)
                    p = 1 + whole_part(counts + 1, total + size)
                    if lang not in pairs:
                        pairs[lang] = np.zeros((len(sources), len(sources)), np.int64)
                    for k in range(len(sources)):
                        pairs[lang][k] += ((p[:, k:k + 1] - p) ** 2 // p).sum(0)
                    q = 1 + whole_part(counts.sum(1, keepdims=True) + 1, total.sum(keepdims=True) + size)
                    term, source = np.nonzero((counts > 0) & (p > q))
                    value = (p[term, source] - q[term, 0]) ** 2 // q[term, 0]
                    yield result(lang, sources, source, "term", part["term"].take(pa.array(term)), value)
        for lang, table in pairs.items():
            sources = shared.value[lang][0]
            one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield result(lang, sources, one, "pair", pa.array(sources).take(pa.array(other)), table[one, other])

    found = shards.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    found = save(found, "differences")
    rows = [(lang, one, "pair", other, 0) for lang, (sources, _, size) in languages.items() if not size
            for one in sources for other in sources if one != other]
    empty = docs.sparkSession.createDataFrame(rows, found.schema)
    pairs = found.where("part = 'pair'").union(empty).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, found.where("part = 'term'"))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))


def count_matrix(counts: pa.Array, sources: list[str]) -> np.ndarray:
    """Lists of sources and their counts as a table of terms by sources."""
    table = np.zeros((len(counts), len(sources)), np.int64)
    own = counts.flatten()
    column = pc.index_in(own.field("source"), pa.array(sources)).to_numpy()
    table[pc.list_parent_indices(counts).to_numpy(), column] = own.field("n").to_numpy()
    return table


def result(lang: str, sources: list[str], source: np.ndarray, part: str, item: pa.Array,
           value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(value), pa.string()), pa.array(sources, pa.string()).take(pa.array(source)),
         pa.array([part] * len(value), pa.string()), item, pa.array(value, pa.int64())],
        names=["lang", "source", "part", "item", "value"])
