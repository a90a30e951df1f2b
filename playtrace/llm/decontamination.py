"""Finding benchmark items inside documents by MinHash containment search, in built-in expressions.

The containment of an item in a document is the share of the item's word shingles that the document
has. Unlike Jaccard similarity, it does not fade as the document grows. An item's bottom-k MinHash
sketch is a uniform sample of its shingles, so the sketch's hits in a document estimate it.

As in Zhu et al., "LSH Ensemble" (2016), items are partitioned by size and the search is tuned for
each partition: how long the sketches are, which documents are long enough to hold such an item, and
how far up a document's own smallest hashes must be looked up.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playtrace.llm.columns import let, or_empty, sliding_windows
from playtrace.llm.rows import drop_rows, select_rows_by_key, row_key
from playtrace.operators.keys import aggregate_by_key
from playtrace.session import intermediate_tables, materialize

_MIN_HITS = 2
_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentSearch:
    """An item leaks into a document that has at least ``threshold`` of its shingles.

    ``miss_chance`` bounds the chance that the sketch of a long item hides a leak; with the defaults,
    an item of under 64 shingles is never missed. The benchmark is broadcast if it has at most
    ``broadcast_shingles`` shingles, and joined by shuffle otherwise. An item of fewer words than a
    shingle, such as "The", can be in any text by chance: it is reported, but makes no document
    contaminated unless ``short_items_count``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-9
    broadcast_shingles: int = 5_000_000
    short_items_count: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def sketch_size(self, largest: int) -> int:
        """The fewest hashes that give two hits for a leaked item of at most ``largest`` shingles."""
        absent = 1 - self.threshold
        certain = int(absent * largest + 1e-9) + _MIN_HITS
        for size in count(_MIN_HITS):
            under_two_hits = absent**size + size * self.threshold * absent ** (size - 1)
            if size >= certain or under_two_hits <= self.miss_chance:
                return size


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """``doc_id``, ``item_id`` and the exact ``containment`` of every leak, once for repeated rows.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits in lower case,
    so spacing and punctuation hide nothing. An item with fewer words than a shingle is sought as
    one phrase, and an item without words is never found.
    """
    return _compute_leaks(documents, benchmark, search).select(
        "row_key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """For each document: ``doc_id``, ``contaminated``, ``n_leaks`` and their highest ``containment`` or 0."""
    leaks = _compute_leaks(documents, benchmark, search)
    summary = {
        "contaminated": F.bool_or("counts"),
        "n_leaks": F.count("*"),
        "containment": F.max("containment"),
    }
    return (
        documents.select(row_key().alias("row_key"))
        .join(aggregate_by_key(leaks, ["row_key"], **summary), "row_key", "left")
        .select("row_key.doc_id", *summary)
        .fillna({"contaminated": False, "n_leaks": 0, "containment": 0})
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return drop_rows(
        documents,
        aggregate_by_key(
            _compute_leaks(documents, benchmark, search).filter("counts"), ["row_key"]
        ),
    )


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    with intermediate_tables() as stored:
        items = stored(_sketch_benchmark_items(benchmark, search))
        return materialize(
            _search_containment(
                documents.select("doc_id", "text"), items, search, stored
            )
        )


def _search_containment(
    documents: DataFrame,
    items: DataFrame,
    search: ContainmentSearch,
    stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    partitions = (
        items.groupBy("width", "partition")
        .agg(
            F.min("size").alias("smallest"),
            F.sum("size").alias("shingles"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        .collect()
    )
    is_small = (
        sum(partition.shingles for partition in partitions) <= search.broadcast_shingles
    )
    as_lookup = F.broadcast if is_small else stored
    widths = sorted(
        {search.shingle_words, *(partition.width for partition in partitions)}
    )

    needed = F.least(F.lit(_MIN_HITS), F.ceil(F.col("size") * search.threshold - 1e-9))
    index = items.select(
        "item", needed.alias("needed"), F.explode("sketch").alias("hash")
    )
    sketch = let(
        _extract_words(),
        lambda words: F.concat(
            *(_sketch_document(words, width, partitions, search) for width in widths)
        ),
    )
    candidates = stored(
        documents.select(row_key().alias("row_key"), sketch.alias("sketch"))
        # The optimizer would guard a plain explode with a filter that computes the sketch again.
        .select("row_key", F.explode_outer("sketch").alias("hash"))
        .join(as_lookup(index), "hash")
        .groupBy("row_key", "item", "needed")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter("hits >= needed")
        .select("row_key", "item")
    )

    phrases = let(
        _extract_words(),
        lambda words: F.concat(
            *(sliding_windows(words, width, _join_words) for width in widths)
        ),
    )
    shingles = items.select("item", F.explode("shingles").alias("phrase"))
    present = (
        select_rows_by_key(documents, stored(aggregate_by_key(candidates, ["row_key"])))
        .select(row_key().alias("row_key"), phrases.alias("phrases"))
        .select("row_key", F.explode_outer("phrases").alias("phrase"))
        .join(as_lookup(shingles.select("phrase")), "phrase", "left_semi")
    )
    # Each side is gone through once, however many items one document holds.
    sought = candidates.join(as_lookup(shingles), "item")
    found = (
        sought.join(present, ["row_key", "phrase"], "left_semi")
        .groupBy("row_key", "item")
        .count()
    )
    counts = (F.col("width") == search.shingle_words) | search.short_items_count
    return (
        found.join(as_lookup(items.select("item", "item_id", "size", "width")), "item")
        .select(
            "row_key",
            "item_id",
            (F.col("count") / F.col("size")).alias("containment"),
            counts.alias("counts"),
        )
        .filter(F.col("containment") >= search.threshold)
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(or_empty("text")), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _sketch_benchmark_items(
    benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Partition ``p`` holds the items whose number of shingles has ``p`` binary digits."""
    words, full = F.col("words"), search.shingle_words
    shingles = F.when(F.size(words) < full, F.array(_join_words(words))).otherwise(
        sliding_windows(words, full, _join_words)
    )
    # An array of words has the same hash as those words given one by one.
    hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    sketch_sizes = F.lit(
        [search.sketch_size(2**partition - 1) for partition in range(_PARTITIONS)]
    )
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size(words) > 0)
        .distinct()
        .select(
            F.xxhash64("item_id", words).alias("item"),
            "item_id",
            F.least(F.size(words), F.lit(full)).alias("width"),
            F.array_distinct(shingles).alias("shingles"),
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("partition", F.length(F.bin("size")))
        .withColumn("sketch", F.slice(hashes, 1, sketch_sizes[F.col("partition")]))
    )


def _sketch_document(
    words: Column, width: int, partitions: Sequence[Row], search: ContainmentSearch
) -> Column:
    """A document's hashes up to the highest that is sketched in any partition whose items it can hold."""
    shingles = F.size(words) - (width - 1)
    ceilings = [
        F.when(shingles / partition.smallest >= search.threshold, partition.ceiling)
        for partition in partitions
        if partition.width == width
    ]
    highest = F.array_max(F.array(*ceilings).cast("array<long>"))
    return let(
        highest,
        lambda ceiling: F.filter(
            sliding_windows(words, width, F.xxhash64), lambda found: found <= ceiling
        ),
    )
