"""Detect license notices in documents with MinHash LSH, using only built-in Spark SQL functions.

Templates are bucketed by length, and each bucket scans a text with overlapping windows slightly
longer than its templates. This gives a lower bound on the Jaccard similarity between a template and
a window that contains it, which determines the number of bands. Windows that share a band with a
template are then verified by exact shingle containment. No text is shuffled.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import (
    bind_once,
    deduplicate_by_id,
    build_shingles,
    extract_words,
)
from tillbook.llm.prefix_filter import threshold_to_fraction
from tillbook.sources.scratch import materialize, materialize_with_metrics

MAX_TEMPLATE_SHINGLES = 500_000

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"


class WindowPlan(NamedTuple):
    """Window and LSH parameters for templates with a shingle count in (`scale` / 2, `scale`]."""

    scale: int
    stride: int
    width: int
    needed: int
    bands: int


def plan_windows(
    scale: int,
    template_sizes: list[int],
    containment: Fraction,
    rows_per_band: int,
    miss_rate: float,
) -> WindowPlan:
    """Compute the window layout and number of LSH bands for one template length bucket.

    Every run of `scale` shingles fits within a window. The probability that a window shares no
    band with a template it contains is at most `miss_rate`.
    """
    stride = max(1, scale // 2)
    width = scale + stride - 1
    min_overlaps = {size: math.ceil(containment * size) for size in template_sizes}
    min_similarity = min(
        overlap / (width + size - overlap) for size, overlap in min_overlaps.items()
    )
    band_miss_rate = 1 - min_similarity**rows_per_band
    num_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    return WindowPlan(scale, stride, width, min(min_overlaps.values()), num_bands)


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    shingle_size: int = 3,
    rows_per_band: int = 2,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Find licenses where one document window has at least `containment` of a template's shingles.

    `templates` has license and text columns. It is broadcast, so it is limited to
    MAX_TEMPLATE_SHINGLES shingles in total. Matching is case-insensitive and considers only letters
    and digits.

    Returns one row per document and license: doc_id, license, containment, first_word and last_word
    (1-based) of the match with the highest containment (ties broken by fit, then earliest position),
    and `best`. `best` is false if, for each of the license's templates, another license has a higher
    fit on most of the same words, as happens with versions of the same license. Fit is the number
    of matched template shingles minus the number of unmatched ones.

    Null and empty texts never match, nor do templates with a null license or fewer than
    `shingle_size` words. Text length is unlimited. Rows with a null doc_id are dropped, duplicate
    doc_ids are deduplicated (keeping the greatest text), and other columns are ignored. Empty input
    produces empty output.
    """
    if not 0 < miss_rate < 1 or min(shingle_size, rows_per_band) < 1:
        raise ValueError(
            "miss_rate must lie between 0 and 1, and sizes must be positive"
        )
    threshold = threshold_to_fraction(containment)
    template_shingles = _build_template_shingles(templates, shingle_size)
    length_buckets = (
        template_shingles.groupBy("scale").agg(collect_set(F.size("wanted"))).collect()
    )
    plans = [
        plan_windows(*bucket, threshold, rows_per_band, miss_rate)
        for bucket in sorted(length_buckets)
    ]
    vocabulary = [
        row[0]
        for row in template_shingles.select(explode("wanted")).distinct().collect()
    ]

    plan = get(
        F.filter(_plans_to_literal(plans), lambda p: p["scale"] == col("scale")), 0
    )
    lsh_index = template_shingles.withColumn("plan", plan)
    lsh_index = materialize(
        lsh_index.select("license", "wanted", _explode_bands("wanted", rows_per_band))
    )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    shingles = build_shingles(_tokenize_text(), shingle_size)
    windows = inline(
        bind_once(
            shingles,
            lambda doc_shingles: _build_windows(doc_shingles, plans, vocabulary),
        )
    )
    window_bands = texts.select("doc_id", windows).select(
        "*", _explode_bands("window", rows_per_band)
    )

    overlap = F.size(array_intersect("wanted", "window")).cast("long")
    meets_threshold = (
        overlap * threshold.denominator
        >= F.size("wanted").cast("long") * threshold.numerator
    )
    candidates = window_bands.join(broadcast(lsh_index), "band")
    matches = candidates.filter(meets_threshold).select(
        "doc_id", "license", "start", "window", "wanted"
    )
    return _select_best_matches(matches.distinct(), overlap, shingle_size)


def _tokenize_text() -> Column:
    return extract_words(lower("text"), _LETTERS_AND_DIGITS)


def _build_template_shingles(templates: DataFrame, shingle_size: int) -> DataFrame:
    """Return license, `wanted` (distinct shingles) and `scale` (length bucket) per valid template."""
    valid_templates = templates.filter(
        isnotnull("license") & (F.size(_tokenize_text()) >= shingle_size)
    )
    shingled = valid_templates.select(
        "license", build_shingles(_tokenize_text(), shingle_size).alias("shingles")
    )
    scale = F.pow(2, length(F.bin(2 * F.size("shingles") - 1)) - 1).cast("int")
    distinct_shingles = array_distinct("shingles")
    template_shingles = shingled.select(
        "license", distinct_shingles.alias("wanted"), scale.alias("scale")
    )
    template_shingles, metrics = materialize_with_metrics(
        template_shingles, shingles=F.sum(F.size("wanted"))
    )
    if (metrics["shingles"] or 0) > MAX_TEMPLATE_SHINGLES:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_SHINGLES} template shingles at a time"
        )
    return template_shingles


def _plans_to_literal(plans: list[WindowPlan]) -> Column:
    fields = ", ".join(f"{name}: int" for name in WindowPlan._fields)
    structs = array(*(struct(*map(lit, plan)) for plan in plans))
    return structs.cast(f"array<struct<{fields}>>")


def _build_windows(
    shingles: Column, plans: list[WindowPlan], vocabulary: list[str]
) -> Column:
    """Build the sliding windows for every length bucket, as structs of plan, start and window.

    A window with fewer template shingles than its bucket requires would fail exact verification
    regardless of its LSH candidates. Pruning it skips its MinHash signature without losing matches.
    """

    def build_plan_windows(hit_positions: Column, plan: Column) -> Column:
        def get_covering_starts(pos: Column) -> Column:
            last_start = pos - pos % plan["stride"]
            return sequence(
                last_start, greatest(pos - plan["width"] + 1, lit(0)), -plan["stride"]
            )

        def build_window(start: Column) -> Column:
            window = F.slice(shingles, start + 1, plan["width"])
            return struct(
                plan.alias("plan"), start.alias("start"), window.alias("window")
            )

        # Each start appears once per hit in its window, so its sorted run length is the hit count.
        def filter_by_min_hits(starts: Column) -> Column:
            lookahead = plan["needed"] - 1
            return F.filter(
                starts, lambda start, i: get(starts, i + lookahead) == start
            )

        sorted_starts = sort_array(
            flatten(transform(hit_positions, get_covering_starts))
        )
        return transform(
            array_distinct(bind_once(sorted_starts, filter_by_min_hits)), build_window
        )

    nullable_hits = transform(
        shingles, lambda shingle, pos: when(shingle.isin(vocabulary), pos)
    )
    return bind_once(
        array_compact(nullable_hits),
        lambda hits: flatten(
            transform(
                _plans_to_literal(plans), lambda plan: build_plan_windows(hits, plan)
            )
        ),
    )


def _explode_bands(shingles: str, rows_per_band: int) -> Column:
    """Explode the shingles' MinHash signature into one row per LSH band, keyed by `band`."""

    def compute_band_keys(hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            return array_min(transform(hashes, lambda h: xxhash64(h.bitwiseXOR(seed))))

        def compute_band_key(band: Column) -> Column:
            minhashes = (
                bind_once(xxhash64(band, lit(row)), compute_minhash)
                for row in range(rows_per_band)
            )
            return xxhash64("plan.scale", band, *minhashes)

        return transform(sequence(lit(1), "plan.bands"), compute_band_key)

    hashes = transform(shingles, lambda shingle: xxhash64(shingle))
    return explode(bind_once(hashes, compute_band_keys)).alias("band")


def _select_best_matches(
    matches: DataFrame, overlap: Column, shingle_size: int
) -> DataFrame:
    def find_match_end(window: Column) -> Column:
        def find_run_end(last_new_pos: Column) -> Column:
            is_past_run = transform(
                window,
                lambda shingle, pos: (pos >= last_new_pos)
                & ~array_contains("wanted", shingle),
            )
            return array_position(array_append(is_past_run, True), True) - 1

        last_new_shingle = element_at(array_intersect(window, "wanted"), -1)
        return bind_once(array_position(window, last_new_shingle), find_run_end)

    def get_matched_position(shingle: Column, pos: Column) -> Column:
        word_pos = col("start") + pos + 1
        in_span = word_pos.between(col("first"), last_pos)
        return when(in_span & array_contains("wanted", shingle), word_pos)

    # Trim each end of a match to the last run of template shingles that adds an unseen shingle,
    # so that phrases repeated in an adjacent license do not extend the span.
    with_end = matches.withColumn("end", find_match_end(col("window")))
    last_pos = col("start") + col("end")
    reversed_window = reverse(F.slice("window", 1, col("end")))
    trimmed = with_end.withColumn(
        "first", last_pos - find_match_end(reversed_window) + 1
    )
    match = struct(
        "license",
        (overlap / F.size("wanted")).alias("containment"),
        col("first").alias("first_word"),
        (last_pos + shingle_size - 1).alias("last_word"),
        (2 * overlap - F.size("wanted")).alias("fit"),
        array_compact(transform("window", get_matched_position)).alias("places"),
    )
    template_sort_key = struct(
        -col("match.containment"), "match.first_word", -col("match.last_word")
    )
    match_spans = trimmed.select("doc_id", "license", "wanted", match.alias("match"))
    per_template = match_spans.groupBy("doc_id", "license", "wanted")
    best_per_template = per_template.agg(
        min_by("match", template_sort_key).alias("match")
    )
    per_doc = best_per_template.groupBy("doc_id").agg(
        collect_list("match").alias("rivals")
    )

    def outranks_match(other: Column) -> Column:
        mostly_overlaps = 2 * F.size(
            array_intersect(other["places"], "places")
        ) > F.size("places")
        return (
            (other["license"] != col("license"))
            & (other["fit"] > col("fit"))
            & mostly_overlaps
        )

    exploded = per_doc.select("*", inline("rivals"))
    flagged = exploded.withColumn("best", ~exists("rivals", outranks_match))
    output_fields = struct("containment", "first_word", "last_word")
    license_sort_key = struct(-col("containment"), -col("fit"), output_fields)
    per_license = flagged.groupBy("doc_id", "license").agg(
        min_by(output_fields, license_sort_key).alias("match"),
        bool_or("best").alias("best"),
    )
    return per_license.select("doc_id", "license", "match.*", "best")
