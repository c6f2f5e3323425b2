"""Near-duplicate detection: for each token set, find one other set with a Jaccard similarity of at least 0.8.

The search is exact. Candidate pairs are generated by bucketing, and every reported pair is verified
on the full sets.

- A short set is assigned a bucket for each subset that omits at most a fifth of its tokens. Two similar
  short sets share such a subset, and any other same-size member of that bucket is an equally valid match.
- A long set is assigned a bucket for each triple of its rarest tokens that fall into the same one of c
  classes. The 2c + 1 rarest tokens it shares with a match must contain such a triple (Wang et al., 2016),
  and the tokens remaining from that position bound the overlap. Triples stay selective even in a small
  catalogue.

Within a bucket, sets with the same size and overlap bound form a group (the ``shelf`` column), and
group pairs that cannot reach the threshold are pruned. A set is first compared with a group's
representatives (``leaders``), then with the rest in growing batches until it has a match. This avoids
all-pairs comparison for large near-duplicate clusters and for many sets that share a common subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import INVOICE, OA, PRODUCT_KEY
from tallyhouse.operators.skew import join_per_key
from tallyhouse.operators.stored import aggregate, join_lines_to_parent, union_all
from tallyhouse.sources.tables import Tables
from tallyhouse.workspace import materialize, task_count

# A fifth of a short set is at most two tokens. Any match for a longer set has at least 12 tokens.
MAX_SHORT_SET_SIZE = 14
MIN_LONG_SET_SIZE = 12

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def find_near_duplicate_invoices(tables: Tables, min_items: int = 4) -> DataFrame:
    """Return invoices whose (product, quantity, price) items are nearly identical to an earlier invoice's."""
    items = join_lines_to_parent(tables, INVOICE, "vendor").where(
        "product_code IS NOT NULL AND net_price IS NOT NULL AND ship_qty > 0"
    )
    invoice_tokens = aggregate(
        items,
        ["invoice_id", "vendor"],
        tokens="collect_set(xxhash64(vendor, product_code, ship_qty, net_price))",
    )
    sets = invoice_tokens.selectExpr(
        "struct(invoice_id, vendor) AS id", "invoice_id AS owner", "tokens"
    )
    matches = find_similar_sets(sets, "other_owner < owner", min_items)
    return matches.selectExpr(
        "id.*", "other.invoice_id AS earlier_invoice_id", "similarity"
    )


def find_similar_products(tables: Tables, min_words: int = 3) -> DataFrame:
    """Return products whose most frequent description is nearly identical to that of another vendor's product."""
    oa_lines = join_lines_to_parent(tables, OA, "vendor").where(
        "net_price > 0 AND product_code != '' AND description != ''"
    )
    top_descriptions = aggregate(
        aggregate(oa_lines, [*PRODUCT_KEY, "description"], lines="count(*)"),
        PRODUCT_KEY,
        text="min(struct(-lines, description)).description",
    )
    words = f"array_distinct(regexp_extract_all(lower(text), r'{WORD_PATTERN}', 0))"
    sets = top_descriptions.selectExpr(
        "struct(vendor, product_code) AS id",
        "xxhash64(vendor) AS owner",
        f"transform({words}, word -> xxhash64(word)) AS tokens",
    )
    return find_similar_sets(sets, "other_owner != owner", min_words).selectExpr(
        "id.*",
        "other.vendor AS other_vendor",
        "other.product_code AS other_code",
        "similarity",
    )


def find_similar_sets(
    sets: DataFrame, eligible: str, min_size: int = 1, portion: int = 64
) -> DataFrame:
    """Return (``id``, ``other``, ``similarity``) for each (``id``, ``owner``, ``tokens``) row that has a match.

    ``tokens`` are distinct 64-bit hashes and ``owner`` is numeric. ``eligible`` is a SQL predicate on
    ``owner`` and ``other_owner``. If it accepts any owner in a group, it must accept the lowest or
    the highest, as ``other_owner < owner`` and ``other_owner != owner`` do.
    """
    keyed_sets = sets.selectExpr(
        "*", "aggregate(tokens, 0L, (all, one) -> all ^ one) AS key"
    )
    sets = materialize(keyed_sets).where(f"size(tokens) >= {min_size}")
    # Deduplicate identical sets so each is searched once, keeping its lowest and highest owner.
    unique = materialize(
        aggregate(
            sets,
            ["key"],
            low="min(struct(owner, id))",
            high="max(struct(owner, id))",
            tokens="first(tokens)",
        )
    )
    postings = materialize(
        union_all([_generate_subset_keys(unique), _generate_rare_triples(unique)])
    )
    shared_buckets = aggregate(postings, ["bucket"], members="count(*)").where(
        "members > 1"
    )
    members = materialize(
        join_per_key(postings, shared_buckets, ["bucket"], "left_semi").selectExpr(
            "*", "struct(bucket, size, most) AS shelf"
        )
    )
    groups = aggregate(
        members,
        ["shelf"],
        members="count(*)",
        low="min(struct(owner, key))",
        high="max(struct(top owner, key))",
    )
    group_pairs = join_per_key(
        groups.selectExpr("shelf.bucket", "shelf"),
        groups.selectExpr(
            "shelf.bucket",
            "shelf AS other_shelf",
            "members",
            "array(low, high) AS leaders",
        ),
        ["bucket"],
    ).where(
        "9 * least(shelf.most, other_shelf.most) >= 4 * (shelf.size + other_shelf.size)"
    )
    # Subset buckets already cover pairs of short sets, so skip those pairs in token-triple buckets.
    # A group with no eligible representative has no eligible member.
    probes = materialize(
        members.join(group_pairs, "shelf")
        .where(
            f"NOT by_token OR greatest(size, other_shelf.size) > {MAX_SHORT_SET_SIZE}"
        )
        .selectExpr("*", "inline(array_distinct(leaders)) AS (other_owner, other_key)")
        .where(eligible)
        .select(
            "key",
            "owner",
            "by_token",
            "other_shelf",
            "members",
            "other_owner",
            "other_key",
        )
    )
    matches = _verified(probes, unique, eligible)

    group_probes = probes.where("by_token AND members > 1").drop(
        "other_owner", "other_key"
    )
    offset = 0
    while not (
        unmatched := group_probes.where(f"members > {offset}").join(
            matches, "key", "anti"
        )
    ).isEmpty():
        candidate_batch = (
            join_per_key(
                members.where("by_token"), groups.select("shelf", "members"), ["shelf"]
            )
            .where(
                f"pmod(xxhash64(key, bucket), members) BETWEEN {offset} AND {portion - 1}"
            )
            .selectExpr(
                "shelf AS other_shelf",
                "key AS other_key",
                "explode(array_distinct(array(owner, top))) AS other_owner",
            )
        )
        matches = matches.unionByName(
            _verified(unmatched.join(candidate_batch, "other_shelf"), unique, eligible)
        )
        offset, portion = portion, portion * 16

    exact = unique.where("low.owner != high.owner").selectExpr(
        "key", "inline(array(low, high)) AS (other_owner, other)", "1D AS similarity"
    )
    return _select_best_match(
        sets.join(matches.unionByName(exact), "key").where(eligible), "id"
    ).drop("other_owner")


def _generate_subset_keys(unique: DataFrame) -> DataFrame:
    """Generate a bucket key for each subset of a short set that omits at most a fifth of its tokens.

    A set's ``key`` is the XOR of its tokens, so XOR-ing a token again gives the key of the subset without it.
    """
    omit_one = "transform(tokens, one -> key ^ one)"
    omit_two = """flatten(transform(tokens, (one, i) ->
        transform(slice(tokens, 1, i), two -> key ^ one ^ two)))"""
    subset_keys = f"array(array(key), if(size >= 5, {omit_one}, array()), if(size >= 10, {omit_two}, array()))"
    return (
        _select_set_attributes(unique)
        .where(f"size <= {MAX_SHORT_SET_SIZE}")
        .repartition(task_count(unique.sparkSession), "key")
        .selectExpr(
            "* EXCEPT (tokens)", f"posexplode({subset_keys}) AS (lacking, buckets)"
        )
        .selectExpr("* EXCEPT (lacking)", "size - lacking AS most", "false AS by_token")
        .selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
    )


def _generate_rare_triples(unique: DataFrame) -> DataFrame:
    """Generate a bucket key for each same-class triple of a long set's rarest tokens.

    Longer sets use more classes, which keeps the number of triples linear in set size. A pair is
    matched using the longer set's class count.
    """

    def class_count_sql(size: str) -> str:
        return f"shiftleft(1, length(bin({size} DIV 16)) - 1)"

    long_sets = _select_set_attributes(unique).where(f"size >= {MIN_LONG_SET_SIZE}")
    set_tokens = long_sets.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")
    shared_tokens = aggregate(set_tokens, ["token"], holders="count(*)").where(
        "holders > 1"
    )
    class_window = (
        "PARTITION BY key, classes, pmod(token, classes) ORDER BY from_here DESC"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    triples = "flatten(transform(rarer, (two, i) -> transform(slice(rarer, 1, i), one -> xxhash64(one, two, token))))"
    return (
        join_per_key(set_tokens, shared_tokens, ["token"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY key ORDER BY holders DESC, token) AS from_here",
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(array({class_count_sql('size')}, {class_count_sql('size * 5 DIV 4')}))) AS classes",
        )
        .selectExpr("*", "least(from_here + 2 * classes, size) AS most")
        .where("5 * most >= 4 * size")
        .selectExpr(
            "*", f"collect_list(token) OVER ({class_window} {preceding_frame}) AS rarer"
        )
        .selectExpr(
            "key",
            "owner",
            "top",
            "size",
            "most",
            "true AS by_token",
            f"explode({triples}) AS bucket",
        )
    )


def _select_set_attributes(unique: DataFrame) -> DataFrame:
    return unique.selectExpr(
        "key", "low.owner", "high.owner AS top", "size(tokens) AS size", "tokens"
    )


def _verified(candidates: DataFrame, unique: DataFrame, eligible: str) -> DataFrame:
    """Compute Jaccard similarity for the candidate pairs and keep each set's best match that meets the threshold."""
    other_sets = unique.selectExpr(
        "key AS other_key", "tokens AS other_tokens", "low", "high"
    )
    scored_pairs = (
        candidates.where(f"key != other_key AND {eligible}")
        .select("key", "other_owner", "other_key")
        .distinct()
        .join(unique.select("key", "tokens"), "key")
        .join(other_sets, "other_key")
        .selectExpr(
            "key",
            "other_owner",
            "if(other_owner = low.owner, low.id, high.id) AS other",
            "size(array_intersect(tokens, other_tokens)) AS shared",
            "size(tokens) + size(other_tokens) AS sizes",
        )
        .where("9 * shared >= 4 * sizes")
        .selectExpr("*", "shared / (sizes - shared) AS similarity")
    )
    return materialize(_select_best_match(scored_pairs, "key"))


def _select_best_match(pairs: DataFrame, group_key: str) -> DataFrame:
    best = aggregate(
        pairs,
        [group_key],
        best="min(struct(-similarity, other_owner, other, similarity))",
    )
    return best.select(group_key, "best.other_owner", "best.other", "best.similarity")
