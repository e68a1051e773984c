"""Cluster rejected messages into a small number of faults.

Most of a rejected message is usually valid, so comparing full texts would make them all look similar. Each message
is first reduced to a template of its invalid parts, and the templates are then clustered by word overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.graphs import connected_components
from rowtide.operators.joins import join_lookup, join_salted
from rowtide.schema import (
    ARRIVAL_ORDER_COLUMNS,
    CONTRACT_COLUMNS,
    EVENT_TYPES,
    NUMBER_FIELDS,
    RECORD_FIELDS,
)
from rowtide.scratch import materialize

_STRING_BODY_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_NUMBER_FIELDS_PATTERN = "|".join(field.json_name for field in NUMBER_FIELDS)
_TEXT_FIELDS_PATTERN = "|".join(
    field.json_name for field in RECORD_FIELDS if field.column in CONTRACT_COLUMNS
)
_ALL_FIELDS_PATTERN = "|".join(field.json_name for field in RECORD_FIELDS)
_EVENT_TYPES_PATTERN = "|".join(EVENT_TYPES)

# Matches a valid JSON field. Unknown string fields are valid unless they are a known name in the wrong case.
_VALID_FIELD_PATTERN = (
    rf'(?:"(?:{_NUMBER_FIELDS_PATTERN})"\s*+:\s*+(?:-?\d{{1,18}}+|null)'
    rf'|"event_type"\s*+:\s*+"(?:{_EVENT_TYPES_PATTERN})"'
    rf'|"(?:{_TEXT_FIELDS_PATTERN}|(?!(?i:{_ALL_FIELDS_PATTERN})")\w++)"\s*+:\s*+(?:{_STRING_BODY_PATTERN}"|null))'
    r"\s*+(?=[,}])"
)

# Applied in order to the remaining text: event types (case-insensitive), words containing a digit, then separators.
_MASKING_RULES = {
    rf"(?i) ?(?:{_EVENT_TYPES_PATTERN}) ?": "<type>",
    r"-?\b(?=[A-Za-z_]*+\d)\w++": "0",
    r"[\s,]++": " ",
    r" ?([{}\[\]:]) ?": "$1",
}

# With 20 bands of 3 hashes, a pair with Jaccard similarity 0.7 shares an LSH bucket with over 99.9% probability.
_NUM_BANDS = 20
_HASHES_PER_BAND = 3


def fault_template(text: Column) -> Column:
    """Build a template by removing a message's valid fields and masking numbers, e.g. ``{} ack 0``."""
    braces = F.regexp_replace(text, rf'{_STRING_BODY_PATTERN}"?|[^"{{}}]++', "")
    is_truncated = F.regexp_count(braces, F.lit(r"\{")) > F.regexp_count(
        braces, F.lit(r"\}")
    )
    template = F.regexp_replace(text, _VALID_FIELD_PATTERN, "")
    for pattern, replacement in _MASKING_RULES.items():
        template = F.regexp_replace(template, pattern, replacement)
    return F.when(is_truncated, "{<cut off>").otherwise(F.trim(template))


def assign_faults(rejected: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Add each rejected message's ``template`` and a ``fault_id`` identifying its cluster.

    Templates with the same reason are linked if their word sets have a Jaccard similarity of at least
    ``min_similarity``. Candidate pairs come from MinHash LSH. Similar templates that share a bucket are always
    assigned to the same fault.
    """
    messages = materialize(
        rejected.withColumn(
            "template", fault_template(F.col("message_value"))
        ).withColumn("template_id", F.md5(F.concat_ws(":", "reason", "template")))
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("template"), F.lit(r'[\p{L}\p{N}_]++|[^\s":]'), 0)
    )
    templates = (
        messages.select("template_id", "reason", "template")
        .distinct()
        .withColumn("words", words)
    )
    components = connected_components(
        link_similar_templates(materialize(templates), min_similarity)
    )
    return join_lookup(
        messages, components.toDF("template_id", "component"), ["template_id"], "left"
    ).select(
        *rejected.columns,
        "template",
        F.coalesce("component", "template_id").alias("fault_id"),
    )


def summarize_faults(clustered_messages: DataFrame) -> DataFrame:
    """Summarize each fault with its most common template, counts, first and last arrival, and earliest message."""
    first_message = F.min(F.struct(*ARRIVAL_ORDER_COLUMNS, "message_value"))
    return (
        clustered_messages.groupBy("fault_id", "reason", "template")
        .agg(
            F.count("*").alias("copies"),
            first_message.alias("first"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .groupBy("fault_id", "reason")
        .agg(
            F.max(F.struct("copies", "template"))["template"].alias("template"),
            F.sum("copies").alias("messages"),
            F.count("*").alias("variants"),
            F.min("first").alias("first"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .selectExpr(
            "fault_id",
            "reason",
            "template",
            "messages",
            "variants",
            "first.arrived_at AS first_arrival",
            "last_arrival",
            "first.topic_partition AS example_partition",
            "first.topic_offset AS example_offset",
            "first.message_value AS example_text",
        )
    )


def link_similar_templates(templates: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect every pair of similar templates that share a MinHash bucket.

    Each template is compared with its bucket's representative (the smallest id), and then with any bucket members
    that are still in a different component.
    """
    bucket_expr = f"""
        explode(transform(sequence(1, {_NUM_BANDS}), band -> xxhash64(reason, band,
            transform(sequence(1, {_HASHES_PER_BAND}), i -> array_min(transform(words, w -> xxhash64(band, i, w)))))))
        AS bucket
    """
    members = materialize(templates.selectExpr("template_id AS b", bucket_expr))
    representatives = (
        members.groupBy("bucket")
        .agg(F.min("b").alias("a"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Variants of a fault share buckets by design, so both a bucket and its representative can be hot keys.
    candidate_pairs = (
        join_lookup(members, materialize(representatives), ["bucket"])
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    compared_pairs = materialize(
        _compare_templates(candidate_pairs, templates, min_similarity)
    )
    edges = compared_pairs.filter("alike").select("a", "b")
    if compared_pairs.filter("NOT alike").isEmpty():
        return edges
    remaining_pairs = _find_unconnected_pairs(members, connected_components(edges))
    return edges.union(
        _compare_templates(remaining_pairs, templates, min_similarity)
        .filter("alike")
        .select("a", "b")
    )


def _find_unconnected_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find template pairs (``a``, ``b``) that share a bucket but belong to different components.

    The join never generates pairs within a bucket's largest component.
    """
    joined = join_lookup(members, components.toDF("b", "component"), ["b"], "left")
    member_components = materialize(
        joined.selectExpr("bucket", "b", "ifnull(component, b) AS component")
    )
    mixed_buckets = (
        member_components.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(size, component)).component AS largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    candidates = materialize(
        join_lookup(member_components, materialize(mixed_buckets), ["bucket"])
    )
    minority_members = candidates.filter("component != largest").selectExpr(
        "bucket", "b AS a", "component AS other"
    )
    pairs = join_lookup(candidates, minority_members, ["bucket"]).filter(
        "component = largest OR component < other"
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _compare_templates(
    pairs: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Flag each pair (``a``, ``b``) as ``alike`` if its Jaccard similarity is at least ``min_similarity``."""
    for side in ("b", "a"):
        words = templates.selectExpr(f"template_id AS {side}", f"words AS {side}_words")
        pairs = join_salted(materialize(pairs), words, [side])
    jaccard_expr = "try_divide(size(array_intersect(a_words, b_words)), size(array_union(a_words, b_words)))"
    return pairs.selectExpr(
        "a", "b", f"ifnull({jaccard_expr} >= {min_similarity}, false) AS alike"
    )
