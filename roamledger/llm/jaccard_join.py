"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Based on Wang, Li and Feng (2012). Shingles are ordered by corpus-wide document frequency. Each document extends
its prefix of rare shingles to minimize its estimated candidate cost. A pair is verified against the original
text only if the two prefixes reach the minimum overlap implied by their lengths.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    struct,
)

from roamledger.llm import jaccard_prefixes as prefixes
from roamledger.llm.counting import (
    Blocks,
    KeySpace,
    build_count_table,
    explode_keys,
    join_counts,
)
from roamledger.operators.graphs import find_connected_components
from roamledger.scaling import broadcast_if_few_keys, skew_join
from roamledger.session import materialized

_PRUNING_COLUMNS = ("n_shingles", "n_unique", "slack", "parity")


def _with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})


class JaccardJoin:
    """Find documents whose ``n``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n`` words is a single shingle.
    A null or wordless text has an empty set and matches nothing. Documents with identical sets, including duplicate
    rows, are collapsed into one *node*. ``doc_id`` may be any orderable type; nulls are ignored when taking the
    minimum. The threshold is inclusive. Other columns are ignored, and empty input returns empty results.
    Posting lists are compared in tiles of about ``tile`` by ``tile`` nodes to spread long lists across tasks.
    """

    def __init__(
        self, docs: DataFrame, n: int = 5, threshold: float = 0.8, tile: int = 512
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold lies above 0 and up to 1"
            )
        self._n, self._tile = n, tile
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._profiles = materialized(
            self._profile(docs).withColumn("node", monotonically_increasing_id())
        )
        self._nodes = materialized(self._distinct_sets())

    def _profile(self, docs: DataFrame) -> DataFrame:
        blocks = Blocks.of(docs)
        key_space = KeySpace.for_corpus(blocks, keys_per_word=1)
        keys_df = explode_keys(
            blocks, key_space, partial(prefixes.document_frequencies, n=self._n)
        )
        profile_fn = partial(prefixes.profiles, n=self._n, threshold=self._threshold)
        return join_counts(
            blocks,
            key_space,
            keys_df,
            build_count_table(keys_df, min_count=2),
            profile_fn,
            prefixes.PROFILE_COLUMNS,
        )

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate profiles to one node per shingle set that could have a match.

        Two similar sets can differ in only a bounded fraction of their shingles. ``slack`` is a set's remaining
        part of that budget after subtracting its unique shingles, scaled to an integer.
        """
        num, denom = self._threshold.as_integer_ratio()
        set_columns = (
            "n_shingles",
            "n_unique",
            "prefix_length",
            "centrality",
            "prefix",
            "parity",
        )
        return (
            self._profiles.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("set_id"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in set_columns),
            )
            .withColumn(
                "slack",
                F.expr(f"{denom - num} * n_shingles - {denom + num} * n_unique"),
            )
        )

    def _may_be_similar(self) -> str:
        """Build the SQL pruning predicate: slack must cover the size and parity bounds on non-unique differences."""
        num, denom = self._threshold.as_integer_ratio()
        hamming_distance = " + ".join(
            f"bit_count(parity[{i}] ^ other_parity[{i}])"
            for i in range(prefixes.PARITY_WORDS)
        )
        size_diff = "abs(n_shingles - n_unique - other_n_shingles + other_n_unique)"
        return f"slack + other_slack >= {denom + num} * greatest({hamming_distance}, {size_diff})"

    def _meetings_with_centres(self) -> DataFrame:
        """Pair each node with only the most central node in each of its posting lists."""
        postings = self._nodes.select(
            "node", "centrality", explode("prefix").alias("shingle")
        )
        centre = max_by("node", struct("centrality", "node")).alias("other_node")
        centres = (
            postings.groupBy("shingle")
            .agg(centre, count("*").alias("nodes"))
            .filter("nodes > 1")
        )
        return skew_join(postings, centres, ["shingle"], "inner").filter(
            "node != other_node"
        )

    def _meetings_across(self, nodes: DataFrame) -> DataFrame:
        """Pair potentially similar nodes that share a posting list but have different ``component`` values.

        ``home`` is the list's largest component, and only nodes outside it probe for matches. Lists that contain
        a single component are skipped.
        """
        postings = nodes.select(
            "node", "component", *_PRUNING_COLUMNS, explode("prefix").alias("shingle")
        )
        component_stats = postings.groupBy("shingle", "component").agg(
            count("*").alias("nodes"), F.max("slack").alias("slack")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            max_by("component", struct("nodes", "component")).alias("home"),
            F.max("slack").alias("most_slack"),
            ceil((F.sum("nodes") - F.max("nodes")) / self._tile).alias("tile_rows"),
            ceil(F.sum("nodes") / self._tile).alias("tile_columns"),
        )
        multi_component_postings = skew_join(
            postings, shingle_stats.filter("tile_rows > 0"), ["shingle"], "inner"
        )
        eligible_postings = materialized(
            multi_component_postings.filter("slack + most_slack >= 0")
        )
        node_columns = ("node", "component", *_PRUNING_COLUMNS)
        probe_df = eligible_postings.filter("component != home").selectExpr(
            *("shingle", "home", *node_columns),
            "pmod(xxhash64(node), tile_rows) AS tile_row",
            "explode(sequence(0, tile_columns - 1)) AS tile_column",
        )
        index_df = eligible_postings.selectExpr(
            *("shingle", *node_columns),
            "explode(sequence(0, tile_rows - 1)) AS tile_row",
            "pmod(xxhash64(node), tile_columns) AS tile_column",
        )
        return (
            probe_df.join(
                _with_other_prefix(index_df, *node_columns),
                ["shingle", "tile_row", "tile_column"],
            )
            .filter(
                f"(other_component = home OR component < other_component) AND {self._may_be_similar()}"
            )
            .selectExpr(
                "greatest(node, other_node) AS node",
                "least(node, other_node) AS other_node",
            )
        )

    def _candidates(self, prefix_matches: DataFrame) -> DataFrame:
        """Keep pairs with enough prefix matches: at least the required overlap minus the longer suffix length."""
        num, denom = self._threshold.as_integer_ratio()
        nodes = self._nodes.select("node", "prefix_length", *_PRUNING_COLUMNS)
        pairs = prefix_matches.groupBy("node", "other_node").agg(
            count("*").alias("matches")
        )
        enriched_pairs = skew_join(
            skew_join(pairs, nodes, ["node"]),
            _with_other_prefix(nodes, *nodes.columns),
            ["other_node"],
        )
        min_overlap = f"({num} * (n_shingles + other_n_shingles) + {denom + num - 1}) DIV {denom + num}"
        max_suffix_length = "greatest(n_shingles - prefix_length, other_n_shingles - other_prefix_length)"
        return enriched_pairs.filter(
            f"matches >= {min_overlap} - {max_suffix_length} AND {self._may_be_similar()}"
        ).select("node", "other_node")

    def _verified(self, prefix_matches: DataFrame) -> DataFrame:
        """Return ``node``, ``other_node`` and exact ``jaccard`` for the candidates that meet the threshold."""
        n, threshold = self._n, self._threshold
        pairs = materialized(self._candidates(prefix_matches))
        candidate_nodes = broadcast_if_few_keys(
            pairs.selectExpr("explode(array(node, other_node)) AS node")
        )
        texts = (
            self._profiles.filter("text IS NOT NULL")
            .select("node", "text")
            .join(candidate_nodes, "node", "left_semi")
        )
        text_pairs = skew_join(
            skew_join(pairs, texts, ["node"]),
            _with_other_prefix(texts, "node", "text"),
            ["other_node"],
        )

        def compute_jaccard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(maxsize=4)(partial(prefixes.shingle_set, n=n))
            for batch in batches:
                similarities = []
                for text, other_text in zip(batch["text"], batch["other_text"]):
                    shingles = get_shingles(text.as_py())
                    other_shingles = get_shingles(other_text.as_py())
                    overlap = len(shingles & other_shingles)
                    similarity = Fraction(
                        overlap, len(shingles) + len(other_shingles) - overlap
                    )
                    similarities.append(
                        float(similarity) if similarity >= threshold else None
                    )
                yield batch.select(["node", "other_node"]).append_column(
                    "jaccard", pa.array(similarities, pa.float64())
                )

        return materialized(
            text_pairs.mapInArrow(
                compute_jaccard, "node long, other_node long, jaccard double"
            ).dropna()
        )

    @staticmethod
    def _merged(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        roots = find_connected_components(edges).withColumnRenamed("node", "component")
        return (
            skew_join(nodes, roots, ["component"])
            .withColumn("component", coalesce("root", "component"))
            .drop("root")
        )

    def _connected(self) -> DataFrame:
        """Label each node with its connected ``component``.

        Linking nodes to their posting list centres clusters near-duplicates in linear time. The exhaustive join
        then runs only across components, since an edge within a component cannot change the result.
        """
        singletons = self._nodes.withColumn("component", col("node"))
        centre_edges = self._verified(self._meetings_with_centres())
        nodes = materialized(
            self._merged(
                singletons,
                centre_edges.selectExpr("node AS one", "other_node AS other"),
            )
        )
        cross_edges = self._verified(self._meetings_across(nodes))
        if cross_edges.isEmpty():
            return nodes
        cross_edges = skew_join(
            cross_edges, nodes.selectExpr("node", "component AS one"), ["node"]
        )
        cross_edges = skew_join(
            cross_edges,
            nodes.selectExpr("node AS other_node", "component AS other"),
            ["other_node"],
        )
        return self._merged(nodes, cross_edges)

    def _per_document(self, sets: DataFrame, **default_exprs: str) -> DataFrame:
        """Join columns of ``sets`` back to documents, using ``default_exprs`` for those that cannot have a match."""
        docs = self._profiles.select("doc_id", "n_shingles", "digest")
        matched_df = skew_join(
            docs.filter("digest IS NOT NULL"),
            sets.select("digest", *default_exprs),
            ["digest"],
        )
        unmatched_df = docs.filter("digest IS NULL").withColumns(
            {name: F.expr(expr) for name, expr in default_exprs.items()}
        )
        return matched_df.unionByName(unmatched_df).drop("digest")

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (min reachable id) and ``component_size``."""
        nodes = self._connected().select("digest", "component", "set_id", "copies")
        component_stats = nodes.groupBy("component").agg(
            F.min("set_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        return self._per_document(
            skew_join(nodes, component_stats, ["component"]),
            component_id="doc_id",
            component_size="1L",
        )

    def memberships(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (min id among documents with the same set)."""
        return self._per_document(self._nodes, set_id="doc_id")

    @cached_property
    def _similar_nodes(self) -> DataFrame:
        return self._verified(
            self._meetings_across(self._nodes.withColumn("component", col("node")))
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``n_links`` (the number of other rows similar to it).

        Rows with identical sets are counted without generating pairs. Near-duplicates cost the same as in ``links``.
        """
        directed_edges = self._similar_nodes.selectExpr(
            "stack(2, node, other_node, other_node, node) AS (node, partner)"
        )
        neighbours = skew_join(
            directed_edges,
            self._nodes.selectExpr("node AS partner", "copies"),
            ["partner"],
        )
        neighbour_counts = neighbours.groupBy("node").agg(
            F.sum("copies").alias("partners")
        )
        node_counts = self._nodes.join(neighbour_counts, "node", "left")
        totals = node_counts.selectExpr(
            "digest", "copies - 1 + coalesce(partners, 0) AS n_links"
        )
        return self._per_document(totals, n_links="0L")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``set_id``, the greater ``other_set_id`` and ``jaccard``.

        The number of pairs is quadratic for near-duplicates; ``components`` clusters them without listing every pair.
        """
        pairs = self._similar_nodes
        set_ids = self._nodes.select("node", "set_id")
        return skew_join(
            skew_join(pairs, set_ids, ["node"]),
            _with_other_prefix(set_ids, "node", "set_id"),
            ["other_node"],
        ).selectExpr(
            "least(set_id, other_set_id) AS set_id",
            "greatest(set_id, other_set_id) AS other_set_id",
            "jaccard",
        )
