"""Exact Jaccard self-join of documents on word shingles, using grouped prefix filtering.

Documents with identical shingle sets form a variant, identified by its minimum doc_id. Variants
with the same prefix and size pass or fail the filters together, so they form a group whose prefix
is indexed once (Bouros et al., "Spatio-textual similarity joins", 2012). Group pairs are filtered
first, then expanded to their members and verified against the actual shingles.

A document's set contains its distinct shingles of `width` words, with A-Z lowercased. A shorter
document yields a single shingle. Null texts and texts without words have an empty set and never
match. Texts may have any length. Rows with a null doc_id are dropped, and duplicate IDs keep the
greatest text. Other columns are ignored. Empty input returns an empty result. `block_rows` and
`counters` are tuning parameters and never change the result.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    mode,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_segment_ids,
    concat_ranges,
    split_words,
    split_text_batches,
)
from tillbook.llm.bloom_cascade import BloomFilter
from tillbook.llm.frames import deduplicate_by_id, workspace
from tillbook.llm.prefix_filter import (
    DEFAULT_NUM_COUNTERS,
    sort_by_tile_and_size,
    generate_candidate_pairs,
    meets_jaccard_threshold,
    threshold_to_fraction,
    summarize_sets,
    estimate_token_frequencies,
)
from tillbook.llm.tiles import BLOCK_ROWS, map_tiles, assign_tiles
from tillbook.operators.components import connected_components
from tillbook.operators.joins import force_reshuffle
from tillbook.sources.scratch import materialize, materialize_with_count

# The Bloom filter that selects texts to verify is embedded in the query plan, so cap it at 256 KB.
_MAX_FILTER_WORDS = 2**15


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and variant per document.

    Documents are linked when their similarity is at least `threshold`, and `component_id` is the
    minimum doc_id in the connected component. Clusters are exact, although not every edge within
    one is verified: each group is first compared with its most likely match, and the full join
    then runs only across the resulting components. As a result, n near duplicates of one text need
    about n comparisons.
    """
    with workspace(docs.sparkSession) as save_result:
        join = _GroupedJoin(docs, width, threshold, block_rows, counters)
        initial = connected_components(
            join.verified(join.likely_pairs()).drop("jaccard")
        )
        members = materialize(
            _with_component_id(join.members, "variant", initial, "label")
        )
        edges = _with_component_id(
            join.verified(join.pairs_across(members)), "one", initial, "one_label"
        )
        edges = _with_component_id(edges, "other", initial, "other_label")
        merged = connected_components(edges.select("one_label", "other_label"))
        clusters = _with_component_id(join.documents(), "variant", initial, "label")
        clusters = _with_component_id(clusters, "label", merged, "component_id")
        return save_result(
            clusters.select("doc_id", "n_shingles", "component_id", "variant")
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return similar pairs as `one`, `other` (the higher doc_id) and `jaccard`.

    All variant pairs that meet `threshold` are returned. Duplicates within a variant are not
    expanded to all pairs: each appears once, paired with its variant at a similarity of 1.
    """
    with workspace(docs.sparkSession) as save_result:
        join = _GroupedJoin(docs, width, threshold, block_rows, counters)
        members = join.members.withColumn("label", col("variant"))
        edges = join.verified(join.pairs_across(members))
        duplicates = join.documents().filter("variant != doc_id")
        return save_result(
            edges.union(duplicates.select("variant", "doc_id", lit(1.0)))
        )


class _GroupedJoin:
    """Materialized intermediate tables shared by both joins.

    Each group is identified by its minimum doc_id, `head`. `members` maps variants to their head
    for groups with at least one posting that may have a match. No other variant can have an edge.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        block_rows: int,
        counters: int,
    ):
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self._width, self._block_rows = width, block_rows
        self._threshold = threshold_to_fraction(threshold)
        self._texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        self._sets = materialize(self._summaries(counters))

        group_keys = ["prefix_digest", "size"]
        min_doc_id = F.min("doc_id")
        self._variants = materialize(
            self._sets.groupBy("digest", *group_keys).agg(min_doc_id.alias("variant"))
        )
        groups = self._sets.groupBy(group_keys).agg(
            min_doc_id.alias("head"),
            first("prefix").alias("prefix"),
            (F.min("digest") != F.max("digest")).alias("several"),
        )
        groups = materialize(groups)
        self._postings = materialize(_get_shared_postings(groups, self._threshold))
        candidates = groups.select(*group_keys, "head").join(
            self._postings, "head", "semi"
        )
        self.members = materialize(
            self._variants.join(candidates, group_keys).select("variant", "head")
        )

    def documents(self) -> DataFrame:
        """Return doc_id, n_shingles and variant. A document without shingles is its own variant."""
        joined = self._sets.join(self._variants.select("digest", "variant"), "digest")
        variant = when(col("size") > 0, col("variant")).otherwise(col("doc_id"))
        return joined.select(
            "doc_id", col("size").alias("n_shingles"), variant.alias("variant")
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each member with its head, and each head with its tokens' most frequent leader.

        The ID shared by many pairs goes in the second column. Its text is then joined to rows that
        already contain a text, so Spark sees their true size when it splits that skewed key.
        """
        max_overlap = least(col("size") - col("position"), col("leader_size"))
        can_match = meets_jaccard_threshold(
            max_overlap, col("size") + col("leader_size"), self._threshold
        )
        candidates = self._postings.filter(can_match & (col("head") != col("leader")))
        pairs = candidates.groupBy("head").agg(mode("leader", True)).union(self.members)
        cols = ("one", "other")
        grouped = (
            pairs.toDF(*cols)
            .filter("one != other")
            .groupBy(least(*cols), greatest(*cols))
        )
        return grouped.agg(
            F.min("one").alias("one"), F.max("other").alias("other")
        ).select(*cols)

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs of members that have different `label` values and pass the filters.

        Members with the same group and label are filtered as one unit. Units with a token's most
        frequent label are indexed but never query, so a large cluster is not compared with itself.
        """
        num_blocks = ceil(count("*") / self._block_rows).alias("blocks")
        is_singleton = (count("*") == 1).alias("alone")
        units = members.groupBy("head", "label").agg(
            F.min("variant").alias("unit"), num_blocks, is_singleton
        )
        units = units.join(
            self._sets.select(col("doc_id").alias("unit"), "bitmap"), "unit"
        )
        # A bitmap describes one variant, so multi-variant units get an empty one to skip that filter.
        bitmap = when(col("alone"), col("bitmap")).otherwise(lit(b""))
        units = materialize(units.withColumn("bitmap", bitmap))

        postings = self._postings.join(units.select("head", "label", "unit"), "head")
        tiles = assign_tiles(
            materialize(_get_cross_component_postings(postings)),
            "token",
            ["unit"],
            self._block_rows,
        )
        pairs = self._filtered(tiles.join(units.drop("head", "alone"), "unit"))

        salt = pmod(xxhash64("variant"), "blocks") + 1
        salted = members.join(units, ["head", "label"]).select("unit", salt, "variant")
        for side in ("one", "other"):
            salts = explode(sequence(lit(1).cast("long"), f"{side}_blocks"))
            join_keys = [f"{side}_unit", "block"]
            pairs = pairs.withColumn("block", salts).join(
                salted.toDF(*join_keys, side), join_keys
            )
        cols = ("one", "other")
        return pairs.select(least(*cols), greatest(*cols)).toDF(*cols)

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the variant pairs that meet the threshold, as `one`, `other` and `jaccard`.

        A Bloom filter on the candidate IDs prunes other texts before the shuffle. It becomes less
        selective as it saturates.
        """
        width, threshold = self._width, self._threshold
        pairs, num_pairs = materialize_with_count(pairs)
        ids = pairs.select(explode(array("one", "other")).alias("key"))
        bloom = BloomFilter.of(
            ids, seed=0, hashes=2, size=min(num_pairs // 2 + 1, _MAX_FILTER_WORDS)
        )
        texts = self._texts.filter(bloom.may_contain(col("doc_id")))
        for side in ("one", "other"):
            pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)

        @arrow_udf("double")
        def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
            text_pairs = zip(
                left.cast(pa.large_binary()), right.cast(pa.large_binary())
            )
            scores = [
                _verify_jaccard(threshold, width, a.as_py(), b.as_py())
                for a, b in text_pairs
            ]
            return pa.array(scores, pa.float64())

        scored = pairs.select(
            "one", "other", jaccard("one_text", "other_text").alias("jaccard")
        )
        return materialize(scored).dropna()

    def _summaries(self, counters: int) -> DataFrame:
        texts = self._texts
        width = self._width
        threshold = self._threshold
        frequencies = estimate_token_frequencies(
            texts, lambda batch: _hash_shingles(batch, width)[0], counters
        )

        def summarize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                hashes, counts = _hash_shingles(batch["text"], width)
                summaries = summarize_sets(
                    hashes, counts, frequencies.value, threshold, 4
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], **summaries})

        return texts.mapInArrow(
            summarize_batches,
            "doc_id long, size long, digest binary, prefix array<long>, prefix_digest binary,"
            " bitmap binary",
        )

    def _filtered(self, tiles: DataFrame) -> DataFrame:
        threshold = self._threshold
        cols = ["one_unit", "one_blocks", "other_unit", "other_blocks"]

        def find_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            batch = sort_by_tile_and_size(batch)
            labels = batch["label"].to_numpy()
            units = batch.select(["unit", "blocks"])
            is_query = batch["asks"].to_numpy(zero_copy_only=False)

            def is_eligible_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                return (is_query[left] != is_query[right]) & (
                    labels[left] != labels[right]
                )

            for left, right, _ in generate_candidate_pairs(
                batch, threshold, is_eligible_pair
            ):
                low, high = np.where(
                    labels[left] < labels[right], (left, right), (right, left)
                )
                yield pa.record_batch(
                    units.take(low).columns + units.take(high).columns, cols
                )

        return map_tiles(
            tiles, find_pairs, ", ".join(f"{name} long" for name in cols)
        ).distinct()


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, including duplicates, and the shingle count for each text."""
    words = split_words(texts, fold_case=True)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - (width - 1), word_counts > 0)
    # Zero-pad between texts so a text with fewer than `width` words still forms one shingle.
    padded = np.zeros(len(words.hashes) + width * len(word_counts), np.uint64)
    padded[
        np.arange(len(words.hashes)) + width * counts_to_segment_ids(word_counts)
    ] = words.hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    return mix64(hashes[concat_ranges(starts, shingle_counts)]), shingle_counts


def _verify_jaccard(threshold: Fraction, width: int, *texts: bytes) -> float | None:
    """Return the Jaccard similarity of two texts' unhashed shingles, or None if below threshold."""
    left, right = (
        set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
        for words in (text.lower().split() for text in texts)
    )
    overlap = len(left & right)
    total = len(left) + len(right)
    return (
        overlap / (total - overlap)
        if meets_jaccard_threshold(overlap, total, threshold)
        else None
    )


def _get_shared_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the postings that may have a match on their token, along with the token's leader.

    The leader is the group with the fewest rarer tokens. Edits introduce rare tokens, so among
    near duplicates the leader tends to be the original text.

    Larger corpora share more tokens by chance. Most of those postings are pruned here: they would
    fail the length filter against every other set with that token, or the positional filter even
    against the smallest such set.
    """
    size = col("size")
    exploded_prefix = posexplode("prefix").alias("position", "token")
    groups = groups.withColumn("size_bit", _size_bucket_bit(size, threshold))
    postings = groups.select("head", "size", "size_bit", "several", exploded_prefix)
    rank = shiftleft(col("position").cast("long"), 32) + F.hash("head")
    size_bits = bit_or("size_bit")
    tokens = postings.groupBy("token").agg(
        size_bits.alias("size_bits"),
        ((count("*") > bit_count(size_bits)) | bool_or("several")).alias("bit_twice"),
        min_by("head", rank).alias("leader"),
        min_by("size", rank).alias("leader_size"),
        F.min("size").alias("smallest"),
    )
    occupied = col("size_bits")
    adjacent = (
        shiftleft(occupied, 1).bitwiseOR(shiftright(occupied, 1)).bitwiseAND(occupied)
    )
    tokens = tokens.withColumn(
        "paired", when(col("bit_twice"), occupied).otherwise(adjacent)
    )
    leaders = materialize(tokens.filter("paired != 0").drop("size_bits", "bit_twice"))

    length_filter = col("size_bit").bitwiseAND(col("paired")) != 0
    position_filter = meets_jaccard_threshold(
        size - col("position"), size + col("smallest"), threshold
    )
    # Never broadcast: the number of shared tokens grows with the corpus.
    filtered = postings.join(leaders.hint("merge"), "token").filter(
        length_filter & position_filter
    )
    return filtered.select("token", "head", "size", "position", "leader", "leader_size")


def _size_bucket_bit(size: Column, threshold: Fraction) -> Column:
    """Map a size to a bucket bit; sizes that pass the length filter get equal or adjacent bits."""
    log_base = 1.001 / threshold
    bucket = least(floor(log(log_base, greatest(size, lit(1)))), lit(62))
    return call_function("shiftleft", lit(1).cast("long"), bucket.cast("int"))


def _get_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of tokens that occur under multiple labels.

    Every posting is indexed (`answers`). All except those with the token's most frequent label
    also act as queries (`asks`).
    """
    counts = postings.groupBy("token", "label").count().groupBy("token")
    tokens = counts.agg(
        max_by("label", "count").alias("commonest"), count("*").alias("labels")
    )
    multi_label_postings = postings.join(
        force_reshuffle(tokens.filter("labels > 1")), "token"
    )
    role_cols = [
        (col("label") != col("commonest")).alias("asks"),
        lit(True).alias("answers"),
    ]
    return multi_label_postings.select("token", "unit", "size", "position", *role_cols)


def _with_component_id(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of `node_col` as `output_col`. Isolated nodes use their own ID."""
    joined = force_reshuffle(df).join(
        components.toDF(node_col, output_col), node_col, "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))
