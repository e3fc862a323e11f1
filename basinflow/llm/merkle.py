"""Merkle manifests for datasets, with a per-row inclusion proof built by pointer jumping.

Every node starts with a pointer to its parent and one proof *step*: its siblings' digests, with a placeholder (`PLACE`)
for its own. Each self-join appends the steps of the referenced ancestor and copies that ancestor's pointer. This
doubles the distance covered, so a tree of height h needs log2(h) joins. Sibling leaves (a *run*) share all but their
first step, so they go through these joins as a single row.

Texts are hashed map-side. Only digests are shuffled, and no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    when,
)

from basinflow.functions.columns import as_column, quoted
from basinflow.llm.tables import COLUMNS
from basinflow.operators.joins import lookup_join, union_all
from basinflow.operators.ranking import rank_within_groups
from basinflow.storage import intermediates, materialize, release

PLACE = "*"
ADDED_COLUMNS = ("leaf", "subroot", "root", "proof")

_DIGEST_LENGTH = 64
# The proof step for the node at 0-based index `place` in its `run` of siblings.
_STEP = f"overlay(array_join(run.digest, ''), '{PLACE}', {_DIGEST_LENGTH} * place + 1, {_DIGEST_LENGTH})"
# A group's tree id is "+" followed by the group value. The null group uses an empty string so that it sorts first.
_TOP_TREE = "top"


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `{UTF-8 byte length}:{value}`, or as `-` if null."""
    texts = [
        (col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in encoded)), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = COLUMNS["documents"],
    *,
    group_by: str = "lang",
    order_by: str = "doc_id",
    keep: Sequence[str] = (),
    fanout: int = 8,
) -> DataFrame:
    """Return each row's `order_by`, `group_by` and `keep` columns, plus its `leaf`, `subroot`, `root` and `proof`.

    Digests are lowercase hex SHA-256 strings and are hashed in that form. A leaf is the `leaf_digest` of `fields`.
    Within a group, leaves are sorted ascending by `order_by`. Each run of `fanout` nodes is concatenated and hashed
    into a parent, level by level, until only the subroot remains; the last run of a level may have just one node. The
    subroots, sorted bytewise by their group as a string, are combined into the root in the same way. A proof has one
    step per level and can be checked with `compute_root_from_proof`.

    Null group values form their own group. Null groups and null ids sort first. Ties on id are broken by leaf digest,
    and duplicate rows each get a leaf. A single leaf is its own subroot and a single subroot is the root; neither adds
    a proof step. Null and empty texts hash differently, long texts are hashed in full, and empty input produces no
    rows. Other columns are ignored, and the added columns replace retained columns of the same name.
    """
    if fanout < 2:
        raise ValueError("A run must have room for two nodes at least")
    keep_cols = [
        name
        for name in dict.fromkeys([order_by, group_by, *keep])
        if name.lower() not in ADDED_COLUMNS
    ]
    leaves = docs.select(
        expr(f"coalesce('+' || string({quoted(group_by)}), '') AS tree"),
        col(quoted(order_by)).alias("id"),
        leaf_digest(*fields).alias("digest"),
        struct(*map(quoted, keep_cols)).alias("row"),
        # A unique tiebreaker, so that any number of duplicate rows can be split into ordered ranges.
        monotonically_increasing_id().alias("copy"),
    )
    with intermediates() as scope:
        leaf_parents, n_trees, max_width = _build_leaf_parents(
            materialize(leaves, "leaves"), fanout
        )
        levels = _build_levels(leaf_parents, max_width, fanout)
        subroots = union_all(
            level.drop("run", "lone") for level in [leaf_parents, *levels]
        ).where("width = 1")
        subroots = materialize(subroots, "subroots")
        ranked = rank_within_groups(
            subroots.withColumn("top", lit(_TOP_TREE)), ["top"], "tree", "position"
        )
        top_levels = _build_levels(
            ranked.withColumns({"tree": col("top"), "width": lit(n_trees)}),
            n_trees,
            fanout,
        )
        root, height = [subroots, *top_levels][-1].select(
            "digest", "height"
        ).first() or (None, 0)
        if height:
            paths = scope.keep(
                _extend_paths_to_root(
                    union_all(map(_child_parent_links, [*levels, *top_levels])), height
                )
            )
            with_paths = leaf_parents.join(
                paths.select("node", "path").hint("merge"), "node"
            )
        else:
            with_paths = leaf_parents.withColumn("path", lit(None).cast("string"))
        scope.keep(leaf_parents)
        subroots = scope.keep(subroots).selectExpr("tree", "digest AS subroot")

    steps_sql = f"concat_ws(' ', if(lone, NULL, {_STEP}), path)"
    return (
        lookup_join(with_paths, subroots, ["tree"], spread_by="position")
        .selectExpr("*", "posexplode(run) AS (place, own)")
        .select(
            "own.row.*",
            col("own.digest").alias("leaf"),
            "subroot",
            lit(root).cast("string").alias("root"),
            expr(f"array_remove(split({steps_sql}, ' '), '') AS proof"),
        )
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf by substituting the running digest for `PLACE` in each step and hashing the result.

    Returns null if a step has no placeholder on a digest boundary, since it could map any leaf to the same root.
    """

    def apply_step(digest: Column, step: Column) -> Column:
        return when(
            instr(step, PLACE) % _DIGEST_LENGTH == 1,
            sha2(replace(step, lit(PLACE), digest), 256),
        )

    return aggregate(proof, as_column(leaf), apply_step)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level and from left to right."""
    return sha2(replace(array_join(proof, ""), lit(PLACE)), 256)


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = COLUMNS["documents"],
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's `key` and a `verified` flag: whether the manifest proves its inclusion in the trusted `root`.

    Modified rows, added rows and rows with a modified proof fail verification. Duplicate rows each get a result.
    """
    proven = (
        manifest.where(compute_root_from_proof("leaf") == root)
        .selectExpr("leaf", "true AS verified")
        .distinct()
    )
    rows = docs.select(
        quoted(key), leaf_digest(*fields), monotonically_increasing_id()
    ).toDF("id", "leaf", "copy")
    joined = lookup_join(
        materialize(rows, "leaves"),
        materialize(proven, "proven"),
        ["leaf"],
        "left",
        spread_by="copy",
    )
    return joined.select(
        col("id").alias(key), col("verified").isNotNull().alias("verified")
    )


def audit_copy(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = COLUMNS["documents"],
    key: str = "doc_id",
) -> DataFrame:
    """Reconcile a dataset copy with its manifest, returning `key`, `leaf`, `n_listed` and `n_found` for each mismatch.

    Only manifest entries that verify against the trusted `root` count as listed. A missing row has
    `n_found < n_listed`, an added or duplicated row has `n_found > n_listed`, and a modified row appears as both. An
    intact or empty dataset produces no rows. A row that was also removed from the manifest can only be detected by
    recomputing the root.

    Nulls and empty texts are treated as ordinary values, long texts are hashed in full, and other columns are ignored.
    Duplicate rows are aggregated map-side before the shuffle.
    """
    expected = manifest.where(compute_root_from_proof("leaf") == root).select(
        quoted(key), "leaf", lit(True)
    )
    actual = docs.select(quoted(key), leaf_digest(*fields), lit(False))
    return (
        expected.union(actual)
        .toDF("id", "leaf", "listed")
        .groupBy("id", "leaf")
        .agg(
            expr("count_if(listed) AS n_listed"),
            expr("count_if(NOT listed) AS n_found"),
        )
        .where("n_listed <> n_found")
        .withColumnRenamed("id", key)
    )


def _build_leaf_parents(leaves: DataFrame, fanout: int) -> tuple[DataFrame, int, int]:
    """Return the leaves' parent nodes with their rows, the number of trees, and the maximum parent count per tree."""
    widths = materialize(
        leaves.groupBy("tree").agg(count("*").alias("width")), "widths"
    )
    n_trees, max_width = widths.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    keyed = leaves.selectExpr("tree", "row", "struct(id, digest, copy) AS key")
    ranked = rank_within_groups(keyed, ["tree"], "key", "position").selectExpr(
        "tree", "position", "key.digest", "row"
    )
    parents = _build_parent_level(
        lookup_join(ranked, widths, ["tree"], spread_by="position"),
        fanout,
        "row",
        height="0",
    )
    return materialize(parents, "runs"), n_trees, -(-max_width // fanout)


def _build_parent_level(
    nodes: DataFrame, fanout: int, *extra_cols: str, height: str
) -> DataFrame:
    """Build the parent level of `nodes`, which must have a 1-based `position` and the `width` of their tree's level."""
    children_sql = (
        f"collect_list(struct({', '.join(['position', 'digest', *extra_cols])}))"
    )
    return (
        nodes.groupBy(
            "tree", "width", expr(f"(position - 1) div {fanout} + 1 AS parent")
        )
        .agg(
            expr(
                f"array_sort({children_sql}, (a, b) -> int(a.position - b.position)) AS run"
            )
        )
        .selectExpr(
            "tree",
            "parent AS position",
            f"(width - 1) div {fanout} + 1 AS width",
            "width = 1 AS lone",
            "if(width = 1, run[0].digest, sha2(array_join(run.digest, ''), 256)) AS digest",
            f"{height} AS height",
            # Each level of a tree has a different width, so this node id is unique.
            "concat_ws('/', width, parent, tree) AS node",
            "run",
        )
    )


def _build_levels(nodes: DataFrame, max_width: int, fanout: int) -> list[DataFrame]:
    """Build and materialize the levels above `nodes` until the widest tree, of `max_width` nodes, is reduced to one."""
    levels = []
    while max_width > 1:
        parents = _build_parent_level(
            nodes.where("width > 1"),
            fanout,
            "node",
            "height",
            height="array_max(run.height) + 1",
        )
        nodes = materialize(parents, "level")
        max_width = -(-max_width // fanout)
        levels.append(nodes)
    return levels


def _child_parent_links(level: DataFrame) -> DataFrame:
    """Return one row per child of the nodes in `level`, with its parent as `ancestor` and its proof step as `path`."""
    children = level.selectExpr(
        "node AS ancestor", "run", "posexplode(run) AS (place, child)"
    )
    return children.selectExpr(
        "child.node", "child.height", "ancestor", f"{_STEP} AS path"
    )


def _extend_paths_to_root(links: DataFrame, height: int) -> DataFrame:
    """Extend every `path`, a space-separated list of proof steps, to the root at `height` by pointer jumping.

    The root has no link, so paths that have reached it are unchanged. Only nodes whose height is at least the current
    jump distance can be ancestors, so the lookup table shrinks as more nodes share the same ancestor.
    """
    links, distance = materialize(links, "paths"), 1
    while distance < height:
        ancestors = links.where(col("height") >= distance)
        next_hops = ancestors.selectExpr(
            "node AS ancestor", "ancestor AS next_ancestor", "path AS next_path"
        )
        joined = lookup_join(links, next_hops, ["ancestor"], "left", spread_by="node")
        extended = joined.selectExpr(
            "node",
            "height",
            "next_ancestor ancestor",
            "concat_ws(' ', path, next_path) path",
        )
        previous_links = links
        links = materialize(extended, "paths")
        distance = 2 * distance
        release(previous_links)
    return links
