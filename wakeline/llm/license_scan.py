"""License notice detection: MinHash LSH finds candidate templates, which are verified by exact containment.

Uses only built-in Spark functions. Words are lowercased runs of letters and digits, so punctuation, comment markers
and line breaks are ignored.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.logic import let
from wakeline.llm.documents import (
    join_findings,
    select_keyed_texts,
    sanitize_text,
    with_findings,
)
from wakeline.llm.license_texts import TEMPLATES
from wakeline.operators.core.columns import with_columns_once
from wakeline.operators.core.joins import lookup_join
from wakeline.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
# A template is compared with passages this many times its length, with a stride of one template length.
PASSAGE_LENGTHS = 3


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters.

    Signatures are computed over text windows of ``window`` shingles with stride ``step``, and over template chunks
    small enough to always fit within one window.

    The number of bands is chosen so that a window and a chunk sharing even one shingle collide with probability
    ``1 - max_miss``. A notice can be a single shingle, and at such low similarity each additional row per band
    would require ten times as many bands.
    """

    window: int = 8
    step: int = 6
    rows_per_band: int = 1
    max_miss: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.step < self.window
            and self.rows_per_band > 0
            and 0 < self.max_miss < 1
        ):
            raise ValueError(
                "Windows must overlap, bands must have rows, and max_miss must lie between 0 and 1"
            )

    @property
    def piece(self) -> int:
        """The template chunk size: the longest run of shingles guaranteed to fit within one window."""
        return self.window - self.step + 1

    @property
    def bands(self) -> int:
        """The number of bands."""
        min_similarity = 1 / (self.window + self.piece - 1)
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-(min_similarity**self.rows_per_band))
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` rows for the names and grant clauses of common licenses."""
    rows = (
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, text in TEMPLATES
    )
    return spark.range(1).select(inline(array(*rows)))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and supporting ``matches`` ordered by position.

    A template matches any passage that contains at least ``min_containment`` of its distinct shingles. Each match has
    ``start`` and ``end`` (zero-based word offsets), ``license`` and ``containment``. To distinguish similar licenses,
    a match is dropped if an overlapping one has a higher score (shingles found minus shingles missing). Ties are kept.

    Null and empty texts have no matches. Templates with a null ``license`` or fewer than three words are ignored,
    and the rest are deduplicated.
    """
    prepared = materialize(_prepare_templates(templates))
    texts = select_keyed_texts(docs)
    candidates = _find_candidate_passages(texts, prepared, min_containment, banding)
    verified = _verify_candidates(
        join_findings(texts, candidates), prepared, min_containment
    )
    annotated = with_findings(
        docs,
        _resolve_overlapping_matches(_extract_occurrences(verified, min_containment)),
    )
    matches = coalesce("matches", array())
    licenses = sort_array(array_distinct(matches["license"]))
    return annotated.select(
        "row.doc_id", licenses.alias("licenses"), matches.alias("matches")
    )


def _hash_shingles(text: Column) -> Column:
    """Return the hash of each word shingle, in text order."""

    def hash_ngrams(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            first_words,
            lambda w, i: xxhash64(w, *(words[i + n] for n in range(1, SHINGLE_WORDS))),
        )

    return let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_ngrams)


def _prepare_templates(templates: DataFrame) -> DataFrame:
    shingled = templates.filter(isnotnull("license")).select(
        "license", _hash_shingles(sanitize_text()).alias("shingles")
    )
    return (
        shingled.filter(size("shingles") > 0)
        .distinct()
        .select(
            xxhash64("license", "shingles").alias("template"),
            "license",
            "shingles",
            size("shingles").alias("length"),
            array_distinct("shingles").alias("wanted"),
        )
    )


def _compute_band_keys(
    df: DataFrame, width: int, step: int, banding: LshConfig
) -> DataFrame:
    """Explode ``shingles`` into one row per window and band, with the window ``start`` and the band's hash ``key``.

    Each window's shingles are projected to scalar columns so that codegen produces a single loop without arrays.
    """
    last_index = size("shingles") - 1
    shingle_cols = {
        f"member_{n}": col("shingles")[least(col("start") + n, last_index)]
        for n in range(width)
    }
    seeds = [col("seed").bitwiseXOR(row) for row in range(banding.rows_per_band)]
    minhashes = (
        least(*(xxhash64(seed.bitwiseXOR(col(name))) for name in shingle_cols))
        for seed in seeds
    )
    return (
        df.filter(last_index >= 0)
        .withColumn("start", explode(sequence(lit(0), last_index, lit(step))))
        .withColumns(shingle_cols)
        .withColumn(
            "seed",
            explode(array(*(xxhash64(lit(band)) for band in range(banding.bands)))),
        )
        .select(
            *df.drop("shingles").columns, "start", xxhash64(*minhashes).alias("key")
        )
    )


def _find_candidate_passages(
    texts: DataFrame, templates: DataFrame, min_containment: float, banding: LshConfig
) -> DataFrame:
    """Return each ``doc`` with the candidate ``passages`` whose windows collide with a template.

    A match spans at least ``min_containment * shingles / window`` windows, and half that many are required to collide.
    This prevents a long template from becoming a candidate wherever one of its common phrases appears.
    """
    min_collisions = (min_containment * size("wanted") / banding.window / 2).alias(
        "quorum"
    )
    template_shingles = templates.select(
        "template", "length", min_collisions, "shingles"
    )
    template_keys = _compute_band_keys(
        template_shingles, banding.piece, banding.piece, banding
    )
    shingled = with_columns_once(texts, {"shingles": _hash_shingles(col("text"))}).drop(
        "text"
    )
    window_keys = _compute_band_keys(shingled, banding.window, banding.step, banding)
    first_passage = greatest(
        floor(col("start") / col("length")) - PASSAGE_LENGTHS + 1, lit(0)
    )
    last_passage = floor((col("start") + banding.window - 1) / col("length"))
    return (
        lookup_join(window_keys, template_keys.drop("start"), ["key"])
        .drop("key")
        .distinct()
        .withColumn("passage", explode(sequence(first_passage, last_passage)))
        .groupBy("doc", "template", "length", "quorum", "passage")
        .count()
        .filter(col("count") >= col("quorum"))
        .groupBy("doc")
        .agg(
            collect_list(
                expr("struct(template, length, int(passage * length) AS offset)")
            ).alias("passages")
        )
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the passages that meet ``min_containment`` for their ``template``, with their sorted ``hits``.

    ``wanted`` is the template's distinct shingle count. Each hit holds a matching shingle's position in the ``doc``
    (``at``) and its ``first`` and ``last`` positions in the template.
    """
    passages = (
        with_columns_once(candidates, {"shingles": _hash_shingles(col("text"))})
        .select("doc", "shingles", inline("passages"))
        .withColumn(
            "shingles",
            F.slice("shingles", col("offset") + 1, col("length") * PASSAGE_LENGTHS),
        )
    )
    num_shared = size(array_intersect("shingles", "wanted"))
    shingles = (
        lookup_join(
            passages, templates.select("template", "license", "wanted"), ["template"]
        )
        .filter(num_shared / size("wanted") >= min_containment)
        .withColumn("wanted", size("wanted"))
        .select(
            "doc",
            "template",
            "license",
            "wanted",
            "offset",
            posexplode("shingles").alias("place", "shingle"),
        )
    )
    template_positions = (
        templates.select("template", posexplode("shingles").alias("place", "shingle"))
        .groupBy("template", "shingle")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    hit = struct((col("offset") + col("place")).alias("at"), "first", "last")
    return (
        lookup_join(shingles, template_positions, ["template", "shingle"])
        .groupBy("doc", "template", "license", "wanted", "offset")
        .agg(sort_array(collect_set(hit)).alias("hits"))
    )


def _extract_occurrences(passages: DataFrame, min_containment: float) -> DataFrame:
    """Return ``doc`` and ``match`` for each template occurrence. A passage may contain multiple or partial ones.

    A run of hits in template order is an occurrence if it meets ``min_containment``. The same applies to the
    ``scattered`` hits before, between or after those runs, for example when a notice's clauses are reordered.
    """
    hits, num_hits = col("hits"), size("hits")

    def to_segments(bounds: Column) -> Column:
        starts = F.slice(bounds, 1, size(bounds) - 1)
        return transform(
            starts,
            lambda start, i: struct(start.alias("low"), bounds[i + 1].alias("high")),
        )

    def slice_hits(segment: Column) -> Column:
        return F.slice(hits, segment["low"] + 1, segment["high"] - segment["low"])

    def is_match(segment: Column) -> Column:
        return (
            size(array_distinct(slice_hits(segment)["first"])) / col("wanted")
            >= min_containment
        )

    def find_matching_segments(bounds: Column) -> Column:
        return F.filter(
            let(sort_array(array_union(array(lit(0), num_hits), bounds)), to_segments),
            is_match,
        )

    run_starts = F.filter(
        sequence(lit(1), num_hits),
        lambda i: get(hits, i)["last"] <= hits[i - 1]["first"],
    )
    segment_hits = col("found")
    shared_shingles = array_distinct("found.first")
    end_index = array_position("found.first", element_at(shared_shingles, -1)) - 1
    match = struct(
        segment_hits[0]["at"].cast("bigint").alias("start"),
        (segment_hits[end_index]["at"].cast("bigint") + SHINGLE_WORDS).alias("end"),
        "license",
        (size(shared_shingles) / col("wanted")).alias("containment"),
        (2 * size(shared_shingles) - col("wanted")).alias("merit"),
        (~array_contains("runs.low", col("stretch.low"))).alias("scattered"),
        "template",
    )
    return (
        with_columns_once(passages, {"runs": find_matching_segments(run_starts)})
        .withColumn(
            "stretch", explode(find_matching_segments(concat("runs.low", "runs.high")))
        )
        .withColumn("found", slice_hits(col("stretch")))
        .select("doc", match.alias("match"))
    )


def _resolve_overlapping_matches(occurrences: DataFrame) -> DataFrame:
    """Return the best ``matches`` per ``doc``, comparing only within groups of transitively overlapping matches."""
    doc_window = Window.partitionBy("doc").orderBy("match")
    prev_max_end = F.max("match.end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("apart", col("match.start") >= prev_max_end)
        .withColumn("location", count_if("apart").over(doc_window))
        .groupBy("doc", "location")
        .agg(
            let(_deduplicate_matches(collect_set("match")), _select_best_matches).alias(
                "matches"
            )
        )
        .groupBy("doc")
        .agg(sort_array(flatten(collect_list("matches"))).alias("matches"))
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (right["start"] < left["end"]) & (left["start"] < right["end"])


def _deduplicate_matches(matches: Column) -> Column:
    """Sort matches best first, and drop any that overlap an already selected match of the same template."""

    def with_sort_key(match: Column) -> Column:
        return struct(
            match["scattered"],
            -match["merit"],
            match["end"] - match["start"],
            match.alias("match"),
        )

    def append_if_unique(acc: Column, match: Column) -> Column:
        is_duplicate = exists(
            acc,
            lambda m: (m["template"] == match["template"]) & _spans_overlap(m, match),
        )
        return when(is_duplicate, acc).otherwise(array_append(acc, match))

    ranked_matches = sort_array(transform(matches, with_sort_key))["match"]
    return let(
        ranked_matches, lambda arr: aggregate(arr, F.slice(arr, 1, 0), append_if_unique)
    )


def _select_best_matches(matches: Column) -> Column:
    def supersedes(other: Column, match: Column) -> Column:
        return _spans_overlap(other, match) & (other["merit"] > match["merit"])

    best_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
    return transform(
        best_matches, lambda match: match.dropFields("merit", "scattered", "template")
    )
