"""Detect credentials and distinguish owner-specific secrets from widely copied examples.

Candidates are found by regex and then identified only by their SHA-256 digest. Distinct repositories and owners are
counted per digest across the corpus. Only documents that contain a candidate are materialized or shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.corpus import sanitized_text
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize


class Detector(NamedTuple):
    """Regex for one kind of secret. Its single group captures the value, which needs ``min_length`` or more characters."""

    kind: str
    pattern: str
    min_length: int = 1


# Password assignments, cloud access key IDs and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)
# The base detectors plus other publicly documented credential formats.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "service_token",
        r"\b((?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,})",
    ),
    Detector("bearer", r"\bBearer +([A-Za-z0-9+/_.=~-]{20,})"),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 6),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[ \r\n]+([A-Za-z0-9+/=\r\n]+)",
        40,
    ),
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
            "rank": pa.int32(),
            "digest": pa.string(),
            "entropy": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and thresholds for classifying secrets.

    Repositories are counted per owner. All null owners count as one, as do null repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10
    # Minimum entropy, in bits per character, for a candidate to be considered machine-generated.
    live_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with the ``secrets`` found in its full text.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``digest``, corpus-wide
    ``repositories`` and ``owners`` counts, and a ``verdict``: ``example`` if widely copied, otherwise ``live`` for
    high entropy or ``weak`` for low entropy. Secrets are sorted by start offset, then in ``DETECTORS`` order. Secrets
    of the same kind never overlap. Null text has no secrets. Duplicate rows get identical results and do not
    inflate the counts.

    ``match_start`` is the offset of the full regex match. For an assignment, it points to the name, not the value.
    """
    classified_docs, clean_docs = _classify_secrets(docs, config)
    empty_secrets = (
        F.array()
        .cast(classified_docs.schema["secrets"].dataType.simpleString())
        .alias("secrets")
    )
    return classified_docs.union(clean_docs.select("document", empty_secrets))


def count_ownership_by_digest(candidates: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per ``digest``. Each step pre-aggregates to avoid skew."""
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def redact_secrets(
    docs: DataFrame,
    config: OwnershipConfig = OwnershipConfig(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace every non-example secret with ``marker``, preserving all rows and columns of ``docs``.

    Overlapping secrets share one marker. Text that is null or has nothing to redact is unchanged. If an ``n_chars``
    column exists, it is updated to the new text length in redacted rows.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists, strict=True)
        return pa.array(
            [
                _redact_spans(text.as_py(), spans.as_py(), marker)
                for text, spans in pairs
            ],
            pa.string(),
        )

    document = F.col("document")
    needs_redaction = F.size("owned") > 0
    secrets_to_redact = F.filter(
        "secrets", lambda secret: secret["verdict"] != "example"
    )
    classified_docs, clean_docs = _classify_secrets(docs, config)
    text = F.make_valid_utf8(document["text"])
    df = classified_docs.withColumn("owned", secrets_to_redact).withColumn(
        "redacted", redact_batch(text, "owned")
    )
    redacted = document.withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return clean_docs.union(
        df.select(F.when(needs_redaction, redacted).otherwise(document))
    ).select("document.*")


def _classify_secrets(
    docs: DataFrame, config: OwnershipConfig
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into documents with classified ``secrets`` and documents with no candidates."""
    # Marked non-deterministic only to prevent a filter on the result from evaluating the UDF twice.
    scan_udf = F.arrow_udf(
        _find_candidates_batch, from_arrow_type(_CANDIDATES_TYPE)
    ).asNondeterministic()
    scanned = docs.select(
        F.struct("*").alias("document"), scan_udf(sanitized_text()).alias("candidates")
    )
    flagged = materialize(
        scanned.where("size(candidates) > 0").withColumn(
            "holder", F.monotonically_increasing_id()
        )
    )
    owner, repository = (
        F.col("document")[name] for name in (config.owner, config.repository)
    )
    candidates = flagged.select(
        "holder",
        owner.alias("owner"),
        repository.alias("repository"),
        F.inline("candidates"),
    )

    kind = F.lit([detector.kind for detector in DETECTORS])[F.col("rank")].alias("kind")
    verdict = _secret_verdict(config)
    secret = F.struct(
        "start",
        "rank",
        "end",
        kind,
        "digest",
        "repositories",
        "owners",
        verdict,
        "match_start",
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda entry: entry.dropFields("rank")
    )
    with_counts = join_lookup(
        candidates, materialize(count_ownership_by_digest(candidates)), ["digest"]
    )
    classified_docs = flagged.join(
        with_counts.groupBy("holder").agg(sorted_secrets.alias("secrets")), "holder"
    )
    return classified_docs.select("document", "secrets"), scanned.where(
        "size(candidates) = 0"
    ).select("document")


def _secret_verdict(config: OwnershipConfig) -> Column:
    is_example = (F.col("owners") >= config.example_owners) & (
        F.col("repositories") >= config.example_repositories
    )
    is_high_entropy = F.col("entropy") >= config.live_entropy
    return (
        F.when(is_example, "example")
        .when(is_high_entropy, "live")
        .otherwise("weak")
        .alias("verdict")
    )


def _find_candidates_batch(texts: pa.Array) -> pa.Array:
    """Prefilter the batch with one combined regex, then extract candidate spans only from matching texts."""
    hits = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in DETECTORS)
    ).to_pylist()
    return pa.array(
        [
            _find_candidates(text.as_py()) if hit else []
            for text, hit in zip(texts, hits)
        ],
        _CANDIDATES_TYPE,
    )


def _find_candidates(text: str) -> list[tuple]:
    return [
        (
            *match.span(1),
            match.start(),
            rank,
            hashlib.sha256(match[1].encode()).hexdigest(),
            _shannon_entropy(match[1]),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
    ]


def _shannon_entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _redact_spans(text: str, spans: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], marker]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
