"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once. Only distinct fingerprints are indexed, so exact duplicates share one entry.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from siftyard.llm.components import find_component_roots
from siftyard.llm.frames import bytes_column, document_identity, packed
from siftyard.llm.gray_index import find_hamming_edges
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(content: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of UTF-8 bytes as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is lowercased
    (ASCII only) and split on ASCII whitespace. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms one shingle, and a text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash(contents: pa.Array) -> pa.Array:
        buffer = b"".join(_simhash(value.as_py(), shingle_words) for value in contents)
        return pa.array(np.frombuffer(buffer, np.int64))

    return simhash(content)


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``; texts
    without words get no special handling. Each group is a connected component, identified by its
    smallest id, which is null only if all its ids are null. Duplicate input rows are preserved.
    """
    clustered = _cluster_documents(docs, key, text, shingle_words, max_distance)
    return clustered.select(
        col("identity.id").alias(key),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id from each ``find_near_duplicates`` group.

    Null ids sort last. If several rows share the smallest id, only one is kept.
    """
    clustered = _cluster_documents(docs, key, text, shingle_words, max_distance)
    canonical_ids = clustered.filter(col("identity") == col("first")).select("identity")
    rows = docs.select(document_identity(key, text).alias("identity"), packed(docs, []))
    canonical_rows = rows.join(materialize(canonical_ids), "identity", "left_semi")
    return canonical_rows.dropDuplicates(["identity"]).select("document.*")


def _cluster_documents(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and canonical group identity (``first``)."""
    fingerprints = materialize(
        docs.select(
            document_identity(key, text).alias("identity"),
            fingerprint(bytes_column(text), shingle_words).alias("fingerprint"),
        )
    )
    nulls_last = struct(isnull("identity.id").alias("unnamed"), "identity")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("least"))
    )
    roots = find_component_roots(find_hamming_edges(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    components = vertices.join(roots, "fingerprint", "left")
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_ids = components.groupBy("root").agg(
        F.min("least").identity.alias("first")
    )
    canonical_lookup = skew_aware_join(
        components, canonical_ids, "root", spread_by="fingerprint"
    ).select("fingerprint", "first")
    return skew_aware_join(
        fingerprints, canonical_lookup, "fingerprint", spread_by="identity"
    )


def _simhash(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
