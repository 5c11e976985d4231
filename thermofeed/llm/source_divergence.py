"""How far the sources of each language differ in their words, and by which words.

Every source of a language is compared with every other one, and with the language as a whole,
by a chi-squared distance between smoothed word frequencies, in whole numbers of
billionths. Tasks count words with Arrow's own string and grouping functions; Spark adds the
partial counts up. For the comparison, the counts are cut into shards of whole
terms. Each shard is laid out as columns, one per source, and gives a partial distance for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from .common import stored

# Everything but letters: ASCII up to @, between Z and a, and from { on. Other scripts consist of term characters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UNIT = 1_000_000_000
# Bytes of text that are split at a time, and partial counts that a task merges before it hands them on.
SPLIT_TOGETHER = 4_000_000
MERGED_TOGETHER = 400_000
# Counts in one shard, and cells of its table that are compared at a time.
SHARD_ROWS = 200_000
COMPARED_CELLS = 1_000_000
KEYS = ["lang", "source", "term"]


def _counted(rows):
    """Partial counts (lang, source, term, count, docs) of some documents (lang, source, text)."""
    import pyarrow as pa
    import pyarrow.compute as pc

    terms = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), pattern=SEPARATORS)
    term = pc.list_flatten(terms).dictionary_encode()
    in_doc = pa.table({"row": pc.list_parent_indices(terms), "term": term.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    row, word = in_doc.column("row"), term.dictionary.take(in_doc.column("term").combine_chunks())
    found = pa.table({"lang": rows.column("lang").take(row), "source": rows.column("source").take(row), "term": word,
                      "count": in_doc.column("count_all"), "docs": pa.array(np.ones(len(word), np.int64))})
    # Splitting leaves an empty term beside an outer separator. One for each document, counting nothing, shows that its source exists.
    here = pa.table({"lang": rows.column("lang"), "source": rows.column("source"), "term": pa.array([""] * rows.num_rows),
                     "count": pa.array(np.zeros(rows.num_rows, np.int64)), "docs": pa.array(np.zeros(rows.num_rows, np.int64))})
    return _merged([found.filter(pc.not_equal(word, "")), here])


def _merged(tables: list):
    import pyarrow as pa

    total = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    return total.select([*KEYS, "count_sum", "docs_sum"]).rename_columns([*KEYS, "count", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) over all ``docs`` (text, lang, source), nulls read as empty texts.

    Each group of language and source also has a row for the empty term, which counts nothing.
    """
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held = []
        for batch in batches:
            sizes = np.cumsum([len(text) for text in batch.column("text").cast(pa.binary()).to_pylist()] or [0])
            starts = np.flatnonzero(np.diff(sizes // SPLIT_TOGETHER, prepend=-1)).tolist() if batch.num_rows else []
            for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
                held.append(_counted(batch.slice(begin, end - begin)))
                if sum(t.num_rows for t in held) > MERGED_TOGETHER:
                    held = [_merged(held)]
                    if held[0].num_rows > MERGED_TOGETHER // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return partial.groupBy(*KEYS).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def smoothed(count: Column, size: Column, vocabulary: Column) -> Column:
    """The share of a term in billionths, every term counted once more, plus 1."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * UNIT, size + vocabulary) + 1


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``smoothed`` for a table of counts with one column per source."""
    small = np.minimum(counts + 1, np.iinfo(np.int64).max // UNIT)
    shares = small * UNIT // totals + 1
    for at in zip(*np.nonzero(counts + 1 > small)):
        shares[at] = (int(counts[at]) + 1) * UNIT // int(totals[at[1]]) + 1
    return shares


def _compare_shard(counts, sources):
    """Partial distances between all sources of a language over the terms of one shard."""
    import pyarrow as pa
    import pyarrow.compute as pc

    names = sources.column("source").combine_chunks()
    totals = (sources.column("size").to_numpy() + sources.column("vocabulary").to_numpy()).astype(np.int64)
    term = counts.column("term").combine_chunks().dictionary_encode()
    row, column = term.indices.to_numpy(), pc.index_in(counts.column("source"), names).to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, count = row[order], column[order], counts.column("count").to_numpy()[order]
    distances = np.zeros((len(names), len(names)), np.int64)
    together = max(1, COMPARED_CELLS // len(names))
    for begin in range(0, len(term.dictionary), together):
        part = slice(*np.searchsorted(row, (begin, begin + together)))
        table = np.zeros((min(together, len(term.dictionary) - begin), len(names)), np.int64)
        table[row[part] - begin, column[part]] = count[part]
        shares = _shares(table, totals)
        for i in range(len(names)):
            distances[i] += ((shares[:, i:i + 1] - shares) ** 2 // shares).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": distances[one, other]})


def source_divergence(docs: DataFrame, folder: str, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source: lang, source, part, item, value, rank.

    Terms are runs of letters, with A-Z in lower case; a language keeps those in at least
    ``least_docs`` of its documents. A term's share p in a source, or q in what it is compared
    with, is smoothed by one occurrence; it contributes (p - q)^2 / q, rounded down. Part ``pair`` sums this over
    all terms for each other source of the language. Part ``term`` lists, against the whole language, the ``top_terms`` terms
    a source uses more than the language does. Ties go to the smaller item.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared too; without any terms in a language its distances are 0. Repeated documents count each time.
    """
    counts = stored(term_counts(docs), folder, "counts")
    same_term = Window.partitionBy("lang", "term")
    terms = counts.filter("term <> ''").select(
        "*", F.sum("docs").over(same_term).alias("in_docs"), F.sum("count").over(same_term).alias("in_lang"),
        (F.row_number().over(same_term.orderBy("source")) == 1).cast("long").alias("first"))
    kept = stored(terms.filter(F.col("in_docs") >= least_docs).drop("docs", "in_docs"), folder, "kept")

    langs = kept.groupBy("lang").agg(F.sum("first").alias("vocabulary"), F.sum("count").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = counts.filter("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0), folder, "groups")

    p, q = smoothed(F.col("count"), F.col("size"), F.col("vocabulary")), smoothed(F.col("in_lang"), F.col("lang_size"), F.col("vocabulary"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    marking = (join_small(kept, groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
               .filter("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms))

    shards = 1 + kept.count() // SHARD_ROWS
    counted = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "count")
    everywhere = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), "source", "size", "vocabulary")
    partial = counted.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _compare_shard, "lang string, source string, item string, value long")
    pairs = (partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    columns = ["item", "value", "rank"]
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), *columns)
            .unionByName(marking.select("lang", "source", F.lit("term").alias("part"), *columns)))
