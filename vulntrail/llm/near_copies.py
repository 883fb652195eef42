"""Near copies by SimHash: fingerprints over word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vulntrail.llm import golay
from vulntrail.llm.components import connected_components
from vulntrail.llm.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 4096  # fingerprints of one key that are compared in one go
FEW = 16  # up to so many, all pairs are compared at once
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of all word shingles of a UTF-8 text, repeats included.

    A-Z count as a-z, and ASCII white space parts words. A text with fewer words than a shingle is
    one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[last:].tolist())], dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash_column(shingle_words: int = SHINGLE_WORDS):
    """Column function from UTF-8 bytes to the fingerprint as a signed 64-bit number; null counts as empty."""

    @F.pandas_udf(T.LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.array([simhash(t or b"", shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return fingerprint


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Keys for each 64-bit fingerprint, -1 where unused, so that any two within 4 bits share one.

    Of two fingerprints within 4 bits, one half differs in at most 2. That half has three parts of
    10 or 11 bits, and one of them is equal. The other two parts together differ in at most 2 bits,
    so they share a Golay key. A key holds the half, the part, its bits and the codeword index.
    """
    out = []
    for half in (0, 1):
        bits = (prints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        parts = (bits & 0x7FF, (bits >> 11) & 0x7FF, bits >> 22)
        for i in range(3):
            first, second = (parts[j] for j in range(3) if j != i)
            codes = golay.keys(first | (second << 11))
            tag = ((half * 3 + i) << 11) | parts[i]
            out.append(np.where(codes >= 0, (tag[:, None] << 12) | codes, -1))
    return np.concatenate(out, axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def fuzzy_keys_column(prints: pd.Series) -> pd.Series:
    return pd.Series([k[k >= 0] for k in fuzzy_keys(prints.to_numpy(np.int64))], dtype=object)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of positions that join all fingerprints reachable in steps of ``max_bits``: a forest, not all pairs."""
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found = left[near].tolist()
            links += [(at, x) for x in found]
            reached += found
            left = left[~near]
    return links


def _links_of_sorted_groups(max_bits: int):
    """For rows sorted by group, the links inside each group; only one group is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 5), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.concatenate(([0], np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1))
            sizes = np.diff(starts, append=len(rows))
            prints, nodes = rows[:, 3].copy().view(np.uint64), rows[:, 4]
            group, few = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes <= FEW, sizes)
            pairs = [np.empty((0, 2), np.int64)]
            for step in range(1, int(min(FEW, sizes.max()))):
                at = np.flatnonzero(few[:-step] & (group[:-step] == group[step:]))
                at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
                pairs.append(np.stack([at, at + step], axis=1))
            for at, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
                pairs.append(np.array(spanning_links(prints[at : at + size], max_bits), np.int64).reshape(-1, 2) + at)
            a, b = nodes[np.concatenate(pairs)].T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            if not len(rows):
                continue
            start = int(np.argmax((rows[:, :3] == rows[-1, :3]).all(axis=1)))
            rest = rows[start:]
            if start:
                yield links(rows[:start])
        if len(rest):
            yield links(rest)

    return run


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` (4 at most) of each other: ``a, b``.

    ``nodes``: ``node, fingerprint``, each fingerprint once. Fingerprints meet in the groups of
    their fuzzy keys. A key of more than ``BLOCK`` fingerprints is split into blocks, and each pair
    of blocks is a group of its own, so no group has more than two blocks and no pair is missed. A group
    of more than ``FEW`` gives a spanning forest of its links instead of all its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")
    keyed = nodes.select("node", "fingerprint", F.explode(fuzzy_keys_column("fingerprint")).alias("key"))
    group = Window.partitionBy("key")
    met = (
        keyed.withColumn("place", F.row_number().over(group.orderBy("fingerprint")) - 1)
        .withColumn("size", F.count(F.lit(1)).over(group))
        .filter("size > 1")
    )
    met = stored(met, "met")
    whole = met.filter(F.col("size") <= BLOCK).withColumns({"low": F.lit(0).cast("bigint"), "high": F.lit(0).cast("bigint")})
    block, blocks = F.floor(F.col("place") / BLOCK), F.ceil(F.col("size") / BLOCK)
    split = met.filter(F.col("size") > BLOCK).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    split = split.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    columns = ["key", "low", "high", "fingerprint", "node"]
    groups = whole.select(columns).unionByName(split.select(columns))
    return (
        groups.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "fingerprint")
        .mapInArrow(_links_of_sorted_groups(max_bits), "a bigint, b bigint")
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component`` of each row; the component is one of its fingerprints."""
    text = F.col("text").cast("binary")
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash_column(shingle_words)(text).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    nodes = stored(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "nodes")
    components = connected_components(fingerprint_links(nodes, max_bits))
    return prints.join(components, prints["fingerprint"] == components["node"], "left").select(
        "doc_id", "text_hash", "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, fingerprint`` (signed 64-bit), ``component_id``.

    Two documents belong together when their fingerprints differ in at most ``max_bits`` bits, and
    so do chains of such pairs; ``component_id`` is the smallest ``doc_id`` of the group, null if all are. Copies
    share a fingerprint and are compared once. Null and empty texts have fingerprint 0; rows that
    repeat a ``doc_id`` stay as they are; other columns of ``docs`` are ignored.
    """
    rows = _grouped(docs, shingle_words, max_bits)
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "component").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Null ids come last. Different texts under one id, or without one, are documents of their own. Of rows that
    repeat both id and text, one stays.
    """
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    chosen = F.min_by(F.struct("doc_id", "text_hash"), order).alias("chosen")
    first = _grouped(docs, shingle_words, max_bits).groupBy("component").agg(chosen).select("chosen.*")
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")  # its columns may have any names
    rows = docs.select(row, F.xxhash64("text").alias("text_hash"), F.col("doc_id").alias("id"))
    same = rows["id"].eqNullSafe(first["doc_id"]) & (rows["text_hash"] == first["text_hash"])
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
