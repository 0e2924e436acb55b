"""Fuzzy duplicate detection for clients who registered twice under slightly different names.

Clients are blocked on spelling variants and phonetic keys. Small blocks are compared pairwise, while large blocks use
a prefix-filter join on purchases. That join prunes a pair only if its upper bound is below the minimum confidence or
cannot beat an existing match, so the result is the same as comparing all pairs in every block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.names import tokenize_name, phonetic_key
from larder.operators.joins import lookup
from larder.operators.ordering import top_n_per_group
from larder.operators.sizing import repartition_if_small
from larder.session import run_in_parallel
from larder.sources.named_tables import read_lines, read_table
from larder.storage.scratch import materialize, materialize_and_count

PLACEHOLDER_NAMES = ("", "null", "unknown")

# Tokens eligible for fuzzy matching. Numbers and initials must match exactly.
_NAME_WORD_PATTERN = r"\A\p{L}{2,}\z"

# Longer tokens use their prefix and suffix as variants, since a single typo can affect only one of the two.
_LONG_WORD_LENGTH = 64

# Maximum block size for all-pairs comparison. In larger blocks, name evidence alone never reaches even odds.
_SMALL_BLOCK = 16

# Name match types: identical tokens, at most one typo, or a phonetic match only.
SAME_WORDS, MISSPELT, SAME_SOUND = range(3)

# Penalty factor for phonetic-only matches, applied per edit beyond a third of the name length.
_EXTRA_EDIT_FACTOR = 0.25

# Priors: the odds that the clients in a block of two are the same person, the factor applied for each
# weaker match type, and the weight of the prior as a number of observed pairs.
_NAME_MATCH_ODDS = 0.3
_MISSPELLING_FACTOR = 0.5
_PRIOR_PAIRS = 30

# Probability that a duplicate registration has the same area as the original.
_SAME_AREA_RATE = 0.9


def find_duplicates(
    clients: DataFrame, lines: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return each client who is likely a `duplicate_of` an earlier one, with the evidence and a `confidence`.

    The confidence is derived from the product of name odds (lower with more `namesakes`), area odds (higher for a
    rarer shared area) and purchase odds (higher with more shared products). Only the name odds are fitted, and
    without labelled data, so use the confidence to rank cases for review.
    """
    blocked_clients = materialize(_build_name_blocks(clients))
    purchases = materialize(
        lookup(
            lines,
            blocked_clients.select("client_id").distinct(),
            ["client_id"],
            "left_semi",
        )
        .select("client_id", "product_id")
        .distinct()
    )
    client_areas = clients.select(F.col("location_area_id").alias("area")).dropna()
    area_share = F.col("count") / client_areas.agg(F.count("*")).scalar()
    areas = materialize(
        client_areas.groupBy("area")
        .count()
        .select("area", area_share.alias("area_share"))
    )
    name_odds = fit_name_odds(blocked_clients, areas)

    blocked_clients = blocked_clients.withColumn(
        "person", F.struct("client_id", "area", "name")
    )
    is_large_block = F.col("namesakes") > _SMALL_BLOCK
    blocks = F.collect_set(F.struct("likeness", "namesakes", "spelling")).alias(
        "blocks"
    )
    names, postings = run_in_parallel(
        clients.sparkSession,
        [
            lambda: materialize(blocked_clients.groupBy("name").agg(blocks)),
            lambda: materialize(
                _build_prefix_postings(
                    blocked_clients.filter(is_large_block),
                    purchases,
                    areas,
                    name_odds,
                    min_confidence,
                )
            ),
        ],
    )

    def score_and_filter(pairs: DataFrame) -> DataFrame:
        pairs = materialize(_add_name_evidence(materialize(pairs.distinct()), names))
        evidence = lookup(
            _with_purchases(pairs, purchases), areas, ["area"], skewed_like=pairs
        )
        return evidence.withColumn("confidence", _compute_confidence(name_odds)).filter(
            F.col("confidence") >= min_confidence
        )

    def select_best_matches(matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, ["client_id"], [F.desc("confidence"), "duplicate_of"], 1, "rank"
        ).drop("rank")

    candidates = _find_candidate_cohorts(postings, name_odds).filter(
        F.col("bound") >= min_confidence
    )
    initial_matches = materialize(
        select_best_matches(
            score_and_filter(
                _generate_block_pairs(blocked_clients.filter(~is_large_block)).union(
                    _select_initial_candidates(candidates)
                )
            )
        )
    )
    best_matches = select_best_matches(
        initial_matches.unionByName(
            score_and_filter(
                _find_remaining_candidates(candidates, postings, initial_matches)
            )
        )
    )
    same_words = (F.col("likeness") == SAME_WORDS).alias("same_words")
    evidence_cols = [
        "edits",
        "namesakes",
        "same_area",
        "shared_products",
        "purchase_overlap",
    ]
    return best_matches.select(
        "client_id", "duplicate_of", same_words, *evidence_cols, "confidence"
    )


def fit_name_odds(blocked_clients: DataFrame, areas: DataFrame) -> list[float]:
    """Estimate, for each name match type, the odds that the clients in a block of two are the same person.

    Unrelated clients share an area only by chance, while duplicates usually do. The mixture proportion is inferred
    from where the observed same-area rate lies between those two rates.
    """
    (chance_rate,) = areas.agg(F.zeroifnull(F.sum(F.pow("area_share", 2)))).first()
    by_spelling = blocked_clients.filter(
        (F.col("namesakes") == 2) & F.col("area").isNotNull()
    ).groupBy("spelling")
    pairs = by_spelling.agg(
        F.when(F.min("name") == F.max("name"), SAME_WORDS)
        .otherwise(F.max("likeness"))
        .alias("likeness"),
        (F.min("area") == F.max("area")).alias("same_area"),
        F.count("*").alias("known_areas"),
    )
    counts = (
        pairs.filter(F.col("known_areas") == 2)
        .groupBy("likeness")
        .agg(F.count("*"), F.count_if("same_area"))
    )
    observed_counts = {
        likeness: (total, same_area_count)
        for likeness, total, same_area_count in counts.collect()
    }

    def estimate_odds(likeness: int, prior: float) -> float:
        total, same_area_count = observed_counts.get(likeness, (0, 0))
        # With fewer areas, a shared area is weaker evidence and the prior carries more weight.
        rate_gap = max(_SAME_AREA_RATE - chance_rate, 0)
        match_weight = rate_gap * max(
            same_area_count - chance_rate * total, 0
        ) + _PRIOR_PAIRS * prior / (1 + prior)
        non_match_weight = rate_gap * max(
            _SAME_AREA_RATE * total - same_area_count, 0
        ) + _PRIOR_PAIRS / (1 + prior)
        return min(match_weight / non_match_weight, _SMALL_BLOCK - 1.0)

    return [
        estimate_odds(match_type, _NAME_MATCH_ODDS * _MISSPELLING_FACTOR**match_type)
        for match_type in (SAME_WORDS, MISSPELT, SAME_SOUND)
    ]


def _hash_spelling_variants(words: Column, name: Column) -> Column:
    """Return the hashes of a name and its single-character deletion variants.

    Names that differ by one deletion, insertion, substitution or transposition share a hash. The name hash is the
    XOR of its token hashes, so it ignores token order and one token can be replaced without rehashing the others.
    """

    def hash_word_variants(word: Column) -> Column:
        prefix_and_suffix = F.array(
            F.left(word, F.lit(_LONG_WORD_LENGTH // 2 - 1)),
            F.right(word, F.lit(_LONG_WORD_LENGTH // 2 - 1)),
        )
        deletions = F.transform(
            F.sequence(F.lit(1), F.length(word)),
            lambda pos: F.overlay(word, F.lit(""), pos, 1),
        )
        variants = F.when(
            F.length(word) > _LONG_WORD_LENGTH, prefix_and_suffix
        ).otherwise(deletions)
        return F.transform(
            variants,
            lambda variant: name.bitwiseXOR(F.xxhash64(word)).bitwiseXOR(
                F.xxhash64(variant)
            ),
        )

    fuzzy_words = F.filter(words, lambda word: word.rlike(_NAME_WORD_PATTERN))
    return F.array_union(
        F.array(name), F.flatten(F.transform(fuzzy_words, hash_word_variants))
    )


def _build_name_blocks(clients: DataFrame) -> DataFrame:
    """Return (spelling, likeness, client_id, area, name, namesakes) rows for each shared spelling or phonetic key."""
    words = F.col("words")
    name_hash = F.aggregate(
        words,
        F.lit(0).cast("bigint"),
        lambda acc, word: acc.bitwiseXOR(F.xxhash64(word)),
    )
    phonetic_tokens = F.transform(
        words,
        lambda word: F.struct(phonetic_key(word).alias("sound"), word.alias("word")),
    )
    blocking_keys = F.array_prepend(
        _hash_spelling_variants(words, F.col("whole")),
        F.xxhash64(F.array_join("by_sound.sound", " "), F.lit(0)),
    )
    is_valid_name = ~F.array_join(words, " ").isin(*PLACEHOLDER_NAMES)
    keyed_clients = materialize(
        repartition_if_small(clients)
        .select(
            "client_id",
            F.col("location_area_id").alias("area"),
            tokenize_name(F.col("fullname")).alias("words"),
        )
        .withColumns({"whole": name_hash, "by_sound": F.sort_array(phonetic_tokens)})
        .select(
            "*",
            F.array_join("by_sound.word", " ").alias("name"),
            F.posexplode(F.when(is_valid_name, blocking_keys)),
        )
        .select(
            F.col("col").alias("spelling"),
            F.when(F.col("pos") == 0, SAME_SOUND).otherwise(MISSPELT).alias("likeness"),
            *("client_id", "area", "name", "whole"),
        )
    )
    # A variant or phonetic block with only one distinct name would just duplicate the full name's block.
    adds_matches = (F.min("whole") != F.max("whole")) | (
        F.min("whole") == F.col("spelling")
    )
    shared_keys = (
        keyed_clients.groupBy("spelling")
        .agg(F.count("*").alias("namesakes"), adds_matches.alias("adds_matches"))
        .filter((F.col("namesakes") > 1) & F.col("adds_matches"))
    )
    return lookup(
        keyed_clients.drop("whole"),
        shared_keys.drop("adds_matches"),
        ["spelling"],
        "inner",
    )


def _combine_evidence(
    name_odds: Column, area_odds: Column, shared: Column, overlap: Column
) -> Column:
    """Combine the evidence into a confidence. Used for both upper bounds and scores so they round identically."""
    return 1 - 1 / (
        1
        + name_odds
        / (F.col("namesakes") - 1)
        * area_odds
        * F.pow(F.lit(4), shared * overlap)
    )


def _compute_confidence(name_odds: list[float]) -> Column:
    same_area = F.col("same_area")
    likeness = F.col("likeness")
    extra_edits = F.when(likeness == SAME_SOUND, F.col("edits") - F.col("letters") / 3)
    return _combine_evidence(
        F.get(F.lit(name_odds), likeness)
        * F.pow(F.lit(_EXTRA_EDIT_FACTOR), F.greatest(extra_edits, F.lit(0))),
        F.when(same_area, _SAME_AREA_RATE / F.col("area_share"))
        .when(~same_area, 1 - _SAME_AREA_RATE)
        .otherwise(1),
        F.col("shared_products"),
        F.col("purchase_overlap"),
    )


def _compare_name_and_area(likeness: Column) -> dict[str, Column]:
    """Return columns comparing the name and area of `person` and `first`, given their block's match type."""
    name = F.col("person.name")
    first_name = F.col("first.name")
    return {
        "likeness": F.when(name == first_name, SAME_WORDS).otherwise(likeness),
        "edits": F.levenshtein(name, first_name),
        "letters": F.greatest(F.length(name), F.length(first_name)),
        "same_area": F.col("person.area") == F.col("first.area"),
    }


def _generate_block_pairs(blocked_clients: DataFrame) -> DataFrame:
    """Pair each `person` with every earlier client (`first`) in the same block."""
    right = blocked_clients.select("spelling", F.col("person").alias("first"))
    return (
        blocked_clients.join(right, "spelling")
        .filter("first.client_id < person.client_id")
        .select("person", "first")
    )


def _build_prefix_postings(
    large_blocks: DataFrame,
    purchases: DataFrame,
    areas: DataFrame,
    name_odds: list[float],
    min_confidence: float,
) -> DataFrame:
    """Build a posting for each product that could be the rarest one a client shares with a likely match.

    `size` is the client's product count. `rest` counts this product and the more common ones, which bounds the
    number shared. A posting with a null product covers the case of no shared products. Same-area pairs need less
    overlap, so per-area keys are added to the block-wide keys. A `cohort` groups a key's postings with identical bounds.
    """
    block_purchases = materialize(
        lookup(
            purchases,
            large_blocks.select("client_id").distinct(),
            ["client_id"],
            "left_semi",
        )
    )
    client_window = Window.partitionBy("client_id")
    ranked = lookup(
        block_purchases,
        materialize(block_purchases.groupBy("product_id").count()),
        ["product_id"],
    ).select(
        "client_id",
        "product_id",
        F.count("*").over(client_window).alias("size"),
        F.row_number()
        .over(client_window.orderBy(F.desc("count"), "product_id"))
        .alias("rest"),
    )
    within_area = F.col("within_area")
    max_shared = F.col("rest")
    scoped = lookup(large_blocks, areas, ["area"]).withColumn(
        "within_area", F.explode(F.lit([True, False]))
    )
    scoped = scoped.filter(~within_area | F.col("area").isNotNull())
    postings = scoped.join(ranked, "client_id").unionByName(
        scoped, allowMissingColumns=True
    )
    area_odds = F.when(within_area, _SAME_AREA_RATE / F.col("area_share")).otherwise(1)
    upper_bound = _combine_evidence(
        F.lit(max(name_odds)),
        area_odds,
        max_shared,
        F.zeroifnull(F.try_divide(max_shared, "size")),
    )
    return (
        postings.fillna(0, ["size", "rest"])
        .filter(upper_bound >= min_confidence)
        .withColumn(
            "key",
            F.xxhash64(
                "spelling",
                "within_area",
                F.when(within_area, F.col("area")),
                "product_id",
            ),
        )
        .withColumn("cohort", F.xxhash64("key", "name", "size", "rest", "area"))
        .select(
            "key",
            "cohort",
            "person",
            "size",
            "rest",
            "within_area",
            "likeness",
            "namesakes",
            "area_share",
        )
        .filter(F.col("person.client_id").isNotNull())
    )


def _find_candidate_cohorts(postings: DataFrame, name_odds: list[float]) -> DataFrame:
    """Join each `person` to cohorts sharing a key, with their `first` member and an upper `bound` on confidence."""
    cohorts = postings.groupBy(
        "key",
        "cohort",
        F.col("size").alias("first_size"),
        F.col("rest").alias("first_rest"),
    )
    cohorts = materialize(cohorts.agg(F.min("person").alias("first")))
    max_shared = F.least("rest", "first_rest")
    max_overlap = F.zeroifnull(
        F.try_divide(max_shared, F.col("size") + F.col("first_size") - max_shared)
    )
    return (
        lookup(
            repartition_if_small(postings).drop("cohort"),
            cohorts,
            ["key"],
            "inner",
            skewed_like=postings,
        )
        .filter("first.client_id < person.client_id")
        .withColumns(
            {
                **_compare_name_and_area(F.col("likeness")),
                "shared_products": max_shared,
                "purchase_overlap": max_overlap,
            }
        )
        .filter(F.col("within_area") == F.col("same_area").eqNullSafe(True))
        .select(
            "person.client_id",
            "person",
            "cohort",
            "first",
            _compute_confidence(name_odds).alias("bound"),
        )
    )


def _select_initial_candidates(candidates: DataFrame) -> DataFrame:
    """Pick each `person`'s earliest and highest-bound candidates, which resolves large groups of near-duplicates."""
    top_candidate = F.min(F.struct(-F.col("bound"), "first"))["first"]
    initial_candidates = candidates.groupBy("person").agg(
        F.array(F.min("first"), top_candidate).alias("guesses")
    )
    return initial_candidates.select("person", F.explode("guesses").alias("first"))


def _find_remaining_candidates(
    candidates: DataFrame, postings: DataFrame, matches: DataFrame
) -> DataFrame:
    """Pair each `person` with every earlier client that could beat the current match, or tie it with a lower ID."""
    may_win_tie = F.expr("bound = confidence AND first.client_id < duplicate_of")
    may_improve = F.expr("confidence IS NULL OR bound > confidence") | may_win_tie
    current_best = matches.select("client_id", "duplicate_of", "confidence")
    candidates = lookup(
        candidates,
        current_best,
        ["client_id"],
        skewed_like=postings.select("person.client_id"),
    )
    candidates = materialize(candidates.filter(may_improve).drop("first"))

    # With no shared products, all members of a cohort score the same, so only the earliest is needed.
    earliest = (
        postings.filter("rest = 0")
        .groupBy("cohort")
        .agg(F.min("person").alias("first"))
    )
    members = earliest.union(postings.filter("rest > 0").select("cohort", "person"))
    pairs = lookup(
        repartition_if_small(candidates),
        members,
        ["cohort"],
        "inner",
        skewed_like=candidates,
    )
    return (
        pairs.filter("first.client_id < person.client_id")
        .filter(may_improve)
        .select("person", "first")
    )


def _add_name_evidence(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Compute name and area evidence for each pair, using the closest-matching block the two names share."""
    keyed_pairs = pairs.withColumns(
        {"name": F.col("person.name"), "first_name": F.col("first.name")}
    )
    with_blocks = lookup(keyed_pairs, names, ["name"])
    with_blocks = lookup(
        with_blocks,
        names.toDF("first_name", "first_blocks"),
        ["first_name"],
        skewed_like=keyed_pairs,
    )
    return with_blocks.withColumn(
        "closest", F.array_min(F.array_intersect("blocks", "first_blocks"))
    ).select(
        "person.client_id",
        "person.area",
        F.col("first.client_id").alias("duplicate_of"),
        *(
            value.alias(name)
            for name, value in _compare_name_and_area(F.col("closest.likeness")).items()
        ),
        "closest.namesakes",
    )


def _with_purchases(pairs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the number of products both clients bought and the Jaccard similarity of their product sets."""
    pair_keys = ["client_id", "duplicate_of"]
    product_counts = materialize(purchases.groupBy("client_id").count())
    with_counts = pairs
    for key in pair_keys:
        with_counts = lookup(
            with_counts,
            product_counts.toDF(key, f"{key}_range"),
            [key],
            skewed_like=pairs,
        )
    with_counts = materialize(with_counts)

    # Probe the larger product set with the smaller one.
    has_fewer_products = F.col("client_id_range") <= F.col("duplicate_of_range")
    oriented_pairs = with_counts.select(
        *pair_keys,
        F.when(has_fewer_products, F.col("client_id"))
        .otherwise(F.col("duplicate_of"))
        .alias("narrower"),
        F.when(has_fewer_products, F.col("duplicate_of"))
        .otherwise(F.col("client_id"))
        .alias("wider"),
    )
    probes = oriented_pairs.join(purchases.toDF("narrower", "product_id"), "narrower")
    shared = lookup(
        probes,
        purchases.toDF("wider", "product_id"),
        ["wider", "product_id"],
        "left_semi",
    )
    union_size = F.col("client_id_range") + F.col("duplicate_of_range") - F.col("count")
    overlap_cols = {
        "shared_products": F.zeroifnull("count"),
        "purchase_overlap": F.zeroifnull(F.col("count") / union_size),
    }
    return (
        with_counts.join(shared.groupBy(pair_keys).count(), pair_keys, "left")
        .withColumns(overlap_cols)
        .drop("count")
    )


def client_fuzzy_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find clients who appear to have registered again under a misspelt, reordered or transliterated name."""
    return find_duplicates(
        read_table(spark, sf_dir, "shop_clients"), read_lines(spark, sf_dir)
    )
