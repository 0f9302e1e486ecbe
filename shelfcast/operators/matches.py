"""The best matches between many queries and many entries, both given as weighted terms."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.session import written

# Python workers receive this module's functions by value, so tasks do not
# need the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One block of queries is scored against one block of entries at a time.
QUERIES, ENTRIES = 8192, 8192


def _packed(batches: Iterator[pa.RecordBatch], name: str, size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``size`` rows, each as one compressed binary value."""
    for batch in batches:
        step = -(-batch.num_rows // max(-(-batch.num_rows // size), 1))
        for start in range(0, batch.num_rows, max(step, 1)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch.slice(start, step))
            yield pa.RecordBatch.from_pydict({name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _terms(block: bytes) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """The ids of a block in ascending order, and per term the place of its id, the term and its weight."""
    rows = pa.ipc.open_stream(block).read_all().combine_chunks()
    order = pc.sort_indices(rows["id"])
    rows = rows.take(order).combine_chunks()
    terms = rows["terms"].combine_chunks()
    place = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    flat = terms.flatten()
    return rows["id"], place, flat.field("term"), flat.field("weight").to_numpy(zero_copy_only=False)


def _best_in_block(queries: bytes, entries: bytes, k: int, threshold: float) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The ``k`` best entries of each query within one block, if their score is above ``threshold``."""
    keys, query, q_terms, factor = _terms(queries)
    doc_ids, place, e_terms, weight = _terms(entries)
    terms = pc.unique(q_terms)
    terms = terms.take(pc.sort_indices(terms))
    at = pc.index_in(e_terms, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False)
    by_term = np.argsort(at, kind="stable")
    first = np.searchsorted(at[by_term], np.arange(len(terms) + 1))
    place, weight = place[by_term], weight[by_term]

    term = pc.index_in(q_terms, value_set=terms).to_numpy(zero_copy_only=False)
    order = np.lexsort((term, query))  # the same sums whatever order rows arrive in
    term, factor = term[order], factor[order]
    bounds = np.searchsorted(query[order], np.arange(len(keys) + 1))
    of, found, similarity, score = [], [], [], np.zeros(len(doc_ids))
    for i in range(len(keys)):
        score[:] = 0
        for j in range(bounds[i], bounds[i + 1]):
            span = slice(first[term[j]], first[term[j] + 1])
            score[place[span]] += factor[j] * weight[span]  # an entry has a term once
        passed = np.flatnonzero(score > threshold)
        if len(passed) > k:
            rounded = np.round(score[passed], 9)
            least = np.partition(rounded, len(passed) - k)[len(passed) - k]
            passed, rounded = passed[rounded >= least], rounded[rounded >= least]
            passed = passed[np.argsort(-rounded, kind="stable")[:k]]
        of.append(np.full(len(passed), i))
        found.append(passed)
        similarity.append(score[passed])
    joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return keys.take(pa.array(joined(of, int))), doc_ids.take(pa.array(joined(found, int))), joined(similarity, float)


def _blocks(rows: DataFrame, key: str, weight: str, name: str, size: int) -> DataFrame:
    """``rows`` of ``key, term, weight`` as blocks of whole keys, written once."""
    term = F.struct("term", F.col(weight).cast("double").alias("weight"))
    return written(rows.groupBy(F.col(key).alias("id")).agg(F.collect_list(term).alias("terms")).mapInArrow(
        lambda batches: _packed(batches, name, size), f"{name} binary"), name.strip("_"))


def best_matches(q: DataFrame, entries: DataFrame, key: str, k: int, threshold: float) -> DataFrame:
    """``key, rank, doc_id, similarity``: per query the ``k`` entries with the highest scores above ``threshold``.

    ``q`` holds ``key, term, _wq`` and ``entries`` ``doc_id, term, _wd``, each term once. A score sums up
    ``_wq * _wd`` over shared terms. Ties, equal to 9 decimals, go to the smaller doc_id. ``threshold`` must not
    be negative.

    Queries and entries are read once and written as blocks. Tasks read the blocks they pair up from there, and hand on
    ``k`` entries per query and pair of blocks at most. So neither copies of the entries nor pairs of
    query and entry are shuffled, and the space on disk grows with the input, not with queries times entries.
    """
    pairs = _blocks(entries, "doc_id", "_wd", "_entries", ENTRIES).crossJoin(_blocks(q, key, "_wq", "_queries", QUERIES))
    schema = f"{key} {q.schema[key].dataType.simpleString()}, doc_id {entries.schema['doc_id'].dataType.simpleString()}, similarity double"

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for e, some in zip(batch["_entries"], batch["_queries"]):
                keys, doc_ids, score = _best_in_block(some.as_py(), e.as_py(), k, threshold)
                yield from pa.table({key: keys, "doc_id": doc_ids, "similarity": score}).to_batches()

    place = Window.partitionBy(key).orderBy(F.round("similarity", 9).desc(), F.col("doc_id").asc())
    ranked = pairs.mapInArrow(best, schema).withColumn("rank", F.row_number().over(place).cast("int")).where(F.col("rank") <= k)
    return ranked.select(key, "rank", "doc_id", "similarity")
