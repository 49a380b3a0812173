"""SpotSigs: fingerprints built from the content words that follow stop words, compared by Jaccard similarity.

See Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008. Stop words are frequent in prose and rare in menus
and advertisements, so the signatures capture a page's main content and skip its boilerplate. Two sets can only be
similar if their sizes are, so sets are partitioned by size, and only adjacent partitions are compared. Implemented
entirely with the DataFrame API.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import repartition_small_input
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_evenly
from skyledger.sources.scratch import materialize

# Articles, prepositions, conjunctions and auxiliary verbs of English, French, German and Spanish.
COMMON_WORDS = (
    *"a an and are as at be by for from has have in is it of on that the this to was were will with".split(),
    *"au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
    *"als auf das dem den der die ein eine für im ist mit nicht sich und von zu".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Parameters for signature extraction and matching.

    A signature is an anchor word plus ``chain`` of the following content words, taking every ``spacing``-th one.
    With the defaults a signature has five words. Sets match at a Jaccard similarity of ``threshold`` or more, which
    must be above 0.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 4
    spacing: int = 1
    threshold: float = 0.8

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit hashes of a text's signatures, ignoring case and punctuation.

        Chains are truncated at the end of the text. If a text has no anchors, such as a list, every word is used
        as an anchor. A text that is null or has no words yields an empty set.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        return F.sort_array(F.array_distinct(_bind_once(words, self._chains)))

    def partition(self, signatures: Column) -> Column:
        """Return a set's size partition. The partitions of two matching sets differ by at most one."""
        return F.floor(
            F.log(F.greatest(F.size(signatures), F.lit(1)))
            / (_EPSILON - math.log(self.threshold))
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the threshold. Jaccard is computed only if the partition and size checks pass."""
        sizes = F.size(left), F.size(right)
        is_adjacent = F.abs(self.partition(left) - self.partition(right)) <= 1
        is_candidate = is_adjacent & (
            F.least(*sizes) >= F.greatest(*sizes) * (self.threshold - _EPSILON)
        )
        return is_candidate & (jaccard(left, right) >= self.threshold)

    def _chains(self, words: Column) -> Column:
        anchors = list(self.anchors)
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(anchors), pos))
        )
        content_words = F.filter(words, lambda word: ~word.isin(anchors))

        def hash_chain(anchor: Column, chain_words: Column, start: Column) -> Column:
            offsets = range(self.spacing - 1, self.chain * self.spacing, self.spacing)
            return F.xxhash64(
                anchor, *(F.get(chain_words, start + offset) for offset in offsets)
            )

        def build_signatures(parts: Column) -> Column:
            # The n-th anchor, at position p, has p - n content words before it.
            anchored = F.transform(
                parts["places"],
                lambda p, n: hash_chain(F.get(words, p), parts["content"], p - n),
            )
            fallback = F.transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            return F.when(F.size(parts["places"]) > 0, anchored).otherwise(fallback)

        return _bind_once(
            F.struct(anchor_positions.alias("places"), content_words.alias("content")),
            build_signatures,
        )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    union_size = F.size(F.array_union(left, right))
    return _bind_once(
        union_size,
        lambda size: F.coalesce(
            F.try_divide(F.size(left) + F.size(right) - size, size), F.lit(1.0)
        ),
    )


def signature_digest(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set. Equal sets have equal digests."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in ``other_cols``, such as revisions.

    Returns ``row``, the input row as a struct, then the text's ``fingerprint``, ``n_signatures`` and
    ``size_partition``. The struct ``against`` has a field for each of ``other_cols``: that text's ``fingerprint``,
    its Jaccard similarity (``likeness``), and whether it ``matches``. Rows are processed independently, so duplicates
    need no special handling. Null text is treated as empty, and long texts are not truncated. Other columns are
    passed through in ``row``; empty input yields empty output.
    """
    set_aliases = {
        name: f"set_{index}" for index, name in enumerate(["text", *other_cols])
    }
    signatures = (
        config.signatures(F.col(name)).alias(alias)
        for name, alias in set_aliases.items()
    )
    text_set = F.col(set_aliases["text"])

    def compare_with(name: str) -> Column:
        other_set = F.col(set_aliases[name])
        similarity = jaccard(text_set, other_set).alias("likeness")
        matches = config.matches(text_set, other_set).alias("matches")
        return F.struct(
            signature_digest(other_set).alias("fingerprint"), similarity, matches
        ).alias(name)

    return df.select(F.struct("*").alias("row"), *signatures).select(
        "row",
        signature_digest(text_set).alias("fingerprint"),
        F.size(text_set).alias("n_signatures"),
        config.partition(text_set).alias("size_partition"),
        F.struct(*map(compare_with, other_cols)).alias("against"),
    )


def find_matching_groups(
    docs: DataFrame, config: SpotSigsConfig = SpotSigsConfig(), piece_rows: int = 2_000
) -> DataFrame:
    """Return ``(doc_id, group_id)`` for each row, using the smallest id in its connected component of matches.

    Two matching sets share one of their rarest signatures, and therefore a bucket. Each set is first compared with
    the representatives of its buckets, which clusters near-duplicates at linear cost. Only sets outside a bucket's
    largest component are then compared with all its members, so no edge is missed. To handle skew in that step, large
    buckets are salted into splits of about ``piece_rows`` members, which does not change the result.

    Texts without words form one group. Duplicate rows get the same result. Rows with a null id are matched normally,
    and a group with only null ids has a null ``group_id``.
    Null text is treated as empty, and long texts are not truncated. Other columns are ignored; empty input yields
    empty output.
    """
    doc_signatures = repartition_small_input(docs).select(
        "doc_id", config.signatures(F.col("text")).alias("signatures")
    )
    doc_signatures = materialize(
        doc_signatures.withColumn(
            "node", F.unhex(signature_digest(F.col("signatures")).substr(1, 32))
        )
    )
    signature_sets = materialize(doc_signatures.select("node", "signatures").distinct())
    members = materialize(_assign_buckets(signature_sets, config))

    representatives = materialize(
        members.groupBy("bucket").agg(F.min("node").alias("other"))
    )
    initial_edges = materialize(
        _verify_candidates(
            join_evenly(members, representatives, ["bucket"], "inner"),
            signature_sets,
            config,
        )
    )
    labelled_members = materialize(_with_component(members, initial_edges))
    edges = initial_edges.unionByName(
        _verify_candidates(
            _cross_group_candidates(labelled_members, config, piece_rows),
            signature_sets,
            config,
        )
    )

    labelled_docs = materialize(
        _with_component(doc_signatures.select("doc_id", "node"), edges)
    )
    group_ids = materialize(
        labelled_docs.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    )
    return join_evenly(labelled_docs, group_ids, ["component"], "inner").select(
        "doc_id", "group_id"
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _assign_buckets(signature_sets: DataFrame, config: SpotSigsConfig) -> DataFrame:
    """Bucket each set by its rarest signatures (prefix filtering), in its own size partition and the next.

    Returns ``(bucket, node, size, rest)``. ``rest`` is the suffix length: the number of the set's signatures from
    the bucketed one through the most frequent.
    """
    exploded = signature_sets.select("node", F.explode("signatures").alias("signature"))
    with_counts = join_evenly(
        exploded,
        materialize(exploded.groupBy("signature").count()),
        ["signature"],
        "inner",
    )
    ranked = with_counts.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ranked")
    )
    size = F.size("ranked")
    prefix = F.slice(
        "ranked",
        1,
        (size - F.ceil(size * (config.threshold - _EPSILON)) + 1).cast("int"),
    )
    partition = config.partition(F.col("ranked")).alias("partition")
    prefix_entries = ranked.select(
        "node",
        size.alias("size"),
        partition,
        F.posexplode(prefix).alias("place", "held"),
    )
    buckets = F.array(
        *(
            F.xxhash64("held.signature", F.col("partition") + offset)
            for offset in (0, 1)
        )
    )
    suffix_length = (F.col("size") - F.col("place")).alias("rest")
    return prefix_entries.filter(F.col("held.count") > 1).select(
        F.explode(buckets).alias("bucket"), "node", "size", suffix_length
    )


def _cross_group_candidates(
    labelled_members: DataFrame, config: SpotSigsConfig, piece_rows: int
) -> DataFrame:
    """Return candidate pairs ``(node, other)`` that share a bucket but belong to different components.

    A bucket's largest component is never joined with itself. In the bucket of their rarest common signature, two
    sets overlap by at most the smaller ``rest``, so a pair is pruned wherever that bound cannot meet the threshold.
    """
    bucket_stats = (
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.ceil(F.sum("count") / piece_rows).alias("pieces"),
            F.count("*").alias("groups"),
        )
    )
    members = join_evenly(
        labelled_members,
        materialize(bucket_stats.filter(F.col("groups") > 1)),
        ["bucket"],
        "inner",
    )
    non_main_members = members.filter(F.col("component") != F.col("main"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    replicated = non_main_members.select(
        "bucket",
        all_salts,
        F.struct("node", "component", "size", "rest").alias("visitor"),
    )
    salted = members.withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
    pairs = salted.join(materialize(replicated), ["bucket", "piece"])
    min_overlap = (F.col("size") + F.col("visitor.size")) * (
        config.threshold / (1 + config.threshold) - _EPSILON
    )
    is_candidate = (F.col("component") != F.col("visitor.component")) & (
        F.least("rest", "visitor.rest") >= min_overlap
    )
    return pairs.filter(is_candidate).select(
        "node", F.col("visitor.node").alias("other")
    )


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, config: SpotSigsConfig
) -> DataFrame:
    """Return the candidate pairs ``(node, other)`` that match, as edges ``(a, b)``."""
    pairs = candidates.select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    )
    pairs = materialize(pairs.filter(F.col("a") != F.col("b")).distinct())
    for side in ("a", "b"):
        pairs = join_evenly(
            pairs, signature_sets.toDF(side, f"set_{side}"), [side], "inner"
        )
    return pairs.filter(config.matches(F.col("set_a"), F.col("set_b"))).select("a", "b")


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = join_evenly(
        df, materialize(connected_components(edges)), ["node"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))
