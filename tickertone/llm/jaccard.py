"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Unrelated documents are all at distance 1 from each other and from any pivot, so pivots alone cannot partition them.
The corpus is therefore first split into top-level regions that no link can cross, using prefix filtering: with
shingles ordered by ascending frequency, two linked sets must share a shingle in their prefixes (Bayardo et al., 2007).
This prunes documents that cannot have a link and determines which of the rest share a task. The recursive Voronoi
join in `regions` then selects the pairs to compare.

Documents with identical shingle sets are deduplicated beforehand, so a group of duplicates costs one comparison.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import lengths_to_offsets
from tickertone.llm.census import DocumentBlocks, KeyOccurrences, KeyTotals
from tickertone.llm.documents import DOC_KEY
from tickertone.llm.folding import DeduplicatedDocuments
from tickertone.llm.groups import connected_components, with_predecessor
from tickertone.llm.regions import self_join_regions
from tickertone.llm.shingles import SimilarityConfig
from tickertone.operators.joins import KeySalter
from tickertone.runtime import checkpoint_reliably

# Each bucket has two slots per byte of corpus text, or about a dozen slots per shingle.
_CORPUS_BYTES_PER_BUCKET = 4 << 20
_SLOT_BITS = 23

_SET_STATS_SCHEMA = (
    "doc_id bigint, doc_rank bigint, doc_hash bigint, copies bigint, n_shingles bigint, set_id binary,"
    " rarest array<struct<shingle: bigint, holders: bigint>>, text string"
)


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, task_load: int = 512
) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and `n_links` (the
    number of other rows linked to this one). Text is tokenized on ASCII whitespace with A to Z lowercased, and
    shingles are compared by 64-bit hash. A text with fewer than `words` words forms a single shingle. `task_load` is
    the approximate number of documents of up to 1,024 words that a task compares at once; it never affects the result.

    Null, empty and blank texts have no links. All other duplicate rows are linked to each other. A component whose
    ids are all null has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    deduped = DeduplicatedDocuments(docs)
    components = _compute_components(
        deduped, words, threshold, task_load, count_links=True
    )
    return deduped.unfold(
        components.selectExpr(
            "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links", "copies"
        )
    )


def remove_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, task_load: int = 512
) -> DataFrame:
    """Return the first document of each `jaccard_join` component, with all of its columns.

    Ties on id are broken by a hash of the text. Of rows with the same id and text, only one is kept.
    """
    deduped = DeduplicatedDocuments(docs)
    components = _compute_components(
        deduped, words, threshold, task_load, count_links=False
    )
    representatives = components.filter(
        "doc_rank = first.doc_rank AND doc_hash = first.doc_hash"
    )
    return (
        deduped.rows.select("row", *DOC_KEY)
        .join(representatives.select(*DOC_KEY), DOC_KEY, "semi")
        .select("row.*")
    )


def _compute_components(
    docs: DeduplicatedDocuments,
    words: int,
    threshold: float,
    task_load: int,
    count_links: bool,
) -> DataFrame:
    """Return each document's id, key, `copies`, `n_shingles`, `n_links` and the `first` document of its component."""
    if words < 1 or task_load < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words and task_load must be positive, and threshold above 0 and at most 1"
        )
    similarity = SimilarityConfig(
        words, Fraction(threshold).limit_denominator(1_000_000)
    )
    blocks = DocumentBlocks(docs)
    set_stats = checkpoint_reliably(
        blocks.census(
            partial(_extract_shingles, similarity=similarity),
            partial(_compute_set_stats, similarity=similarity),
            _SET_STATS_SCHEMA,
            blocks.n_groups(_CORPUS_BYTES_PER_BUCKET),
            _SLOT_BITS,
        )
    )
    links = checkpoint_reliably(
        self_join_regions(
            *_assign_top_level_regions(set_stats), similarity, task_load, count_links
        )
    )

    sort_key = F.struct(*DOC_KEY, "doc_id")
    roots = connected_components(links.select("set_id", "linked_to")).withColumnRenamed(
        "node", "set_id"
    )
    sets = checkpoint_reliably(
        set_stats.filter("text IS NOT NULL")
        .groupBy("set_id")
        .agg(F.sum("copies").alias("copies"), F.min(sort_key).alias("first_copy"))
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_others")),
            "set_id",
            "left",
        )
        .join(roots, "set_id", "left")
        .selectExpr(
            "set_id",
            "first_copy",
            "nvl(root, set_id) AS root",
            "copies - 1 + nvl(n_others, 0) AS n_links",
        )
    )
    representatives = sets.groupBy("root").agg(F.min("first_copy").alias("first"))
    set_components = (
        KeySalter(sets, ["root"], ["set_id"])
        .join(representatives)
        .select("set_id", "first", "n_links")
    )
    documents = set_stats.select("doc_id", *DOC_KEY, "copies", "n_shingles", "set_id")
    joined = KeySalter(documents, ["set_id"], DOC_KEY).join(set_components, "left")
    n_duplicate_links = F.expr("IF(n_shingles > 0, copies - 1, 0)")
    return joined.withColumns(
        {
            "first": F.coalesce("first", sort_key),
            "n_links": F.coalesce("n_links", n_duplicate_links),
        }
    )


def _assign_top_level_regions(set_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, each in the same `region` as its possible matches, and their rare shingles."""
    set_level_aggs = (F.any_value(name).alias(name) for name in ("rarest", "text"))
    sets = (
        set_stats.filter("text IS NOT NULL")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.count("*").alias("owners"),
            F.sum("copies").alias("copies"),
            *set_level_aggs,
        )
    )
    rare_shingles = (
        sets.select("set_id", "owners", F.inline("rarest"))
        .filter("holders > owners")
        .select("shingle", "set_id")
    )
    edges = (
        with_predecessor(rare_shingles, ["shingle"], "set_id")
        .filter("earlier IS NOT NULL")
        .select("set_id", "earlier")
    )
    return (
        sets.drop("owners", "rarest").join(
            connected_components(edges).toDF("set_id", "region"), "set_id"
        ),
        rare_shingles,
    )


def _extract_shingles(
    block: pa.Table, similarity: SimilarityConfig
) -> tuple[tuple[np.ndarray, np.ndarray], KeyOccurrences]:
    hashes, offsets = similarity.shingles(block["text"])
    return (hashes, offsets), KeyOccurrences(hashes)


def _compute_set_stats(
    block: pa.Table,
    sets: tuple[np.ndarray, np.ndarray],
    totals: KeyTotals,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Compute each document's `set_id` and list its prefix (rarest) shingles that also occur in other documents.

    A document with no shared prefix shingle cannot link to any other, so its text is set to null.
    """
    hashes, offsets = sets
    sizes = np.diff(offsets)
    n_unique = np.diff(lengths_to_offsets(totals.counts == 1)[offsets])
    n_shared = np.maximum(np.minimum(similarity.spare(sizes) + 1, sizes) - n_unique, 0)
    index_chunks = [np.empty(0, np.int64)]
    for row in np.flatnonzero(n_shared):
        frequency_order = np.argsort(
            totals.counts[offsets[row] : offsets[row + 1]], kind="stable"
        )
        index_chunks.append(
            offsets[row]
            + frequency_order[n_unique[row] : n_unique[row] + n_shared[row]]
        )
    prefix_indices = np.concatenate(index_chunks)
    entries = pa.StructArray.from_arrays(
        [hashes[prefix_indices].view(np.int64), totals.counts[prefix_indices]],
        ["shingle", "holders"],
    )
    return pa.table(
        {
            **{name: block[name] for name in ["doc_id", *DOC_KEY, "copies"]},
            "n_shingles": sizes,
            "set_id": [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ],
            "rarest": pa.ListArray.from_arrays(lengths_to_offsets(n_shared), entries),
            "text": pc.if_else(n_shared > 0, block["text"], None),
        }
    )
