"""Quality rules for documents, and verdicts on the hosts that publish them. Built-in expressions only.

Every signal is computed inside its own row, so no text is shuffled. A host's rate of failing documents is shrunk
towards the corpus's with a beta prior fitted to all hosts, so a host is condemned by a record, not by a few pages.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.corpus import (
    WORD_PATTERN,
    exclude_documents,
    document_key_columns,
    sanitized_text,
)
from rowtide.operators.joins import join_lookup
from rowtide.scratch import materialize

# The bounds of a prior's weight, in documents: that of the uniform prior, and that for hosts that are all alike.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document, and a host, must keep."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    max_capital_share: float = 0.4
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    # A bad host must also be worse than the corpus by this many standard deviations of its posterior.
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Each rule's name, and the condition on a document's signals under which it fails."""
        words = F.col("n_words")
        characters = F.col("word_chars")
        shortest, longest = self.mean_word_length
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_word_percent * words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * words,
            "duplicate_lines": F.col("dup_line_share") > self.max_duplicate_line_share,
            "shouting": F.col("n_capitals") > self.max_capital_share * characters,
            "word_length": ~characters.between(shortest * words, longest * words),
        }


class BetaPrior(NamedTuple):
    """A beta distribution of hosts' failure rates: its mean, and its weight in documents (alpha plus beta)."""

    mean: float
    weight: float


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``: its :func:`signals`, ``failed_rules``, its host's verdict, and ``kept``.

    ``base_failed`` is true for a text that is too short or repetitive. A document is kept if it fails no rule and
    its host is not rejected. The column ``host`` holds URLs or plain names. A null text is empty, and so too short.
    A document without a host is judged alone. Repeated rows each count towards their host's rate.
    """
    names = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in rules.failures().items()))
    )
    checked = materialize(
        compute_quality_signals(docs, host).withColumn("failed_rules", names)
    )
    # Joining on a digest keeps the rows of the verdicts at one width, however long a host's name is.
    digest = F.md5("domain").alias("domain_digest")
    verdicts = assess_hosts(checked, rules).select(
        digest, "host_failure_rate", "host_rejected"
    )
    return (
        join_lookup(checked.select("*", digest), verdicts, ["domain_digest"], "left")
        .drop("domain_digest")
        .fillna({"host_rejected": False})
        .withColumn(
            "base_failed",
            F.expr("arrays_overlap(failed_rules, array('too_short', 'repetitive'))"),
        )
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs`` that :func:`assess_quality` keeps, unchanged. Repeats of a rejected document go too."""
    return exclude_documents(docs, assess_quality(docs, host, rules).filter("NOT kept"))


def compute_quality_signals(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row, its identity, its ``domain`` and these counts over its whole text.

    ``n_words``, ``word_chars``  words between ASCII white space, and the code points in them
    ``n_symbols``                characters among ``# * $ % & | < >``
    ``n_capitals``               upper-case letters
    ``n_dup_lines``              lines that hold a word and equal an earlier line
    ``dup_line_share``           their share of such lines, or of those lines' bytes if that is less
    ``n_repeat_words``           words in three-word windows that occur more than once, first occurrence included
    """
    name = F.col(host).cast("string")
    domain = F.regexp_replace(
        F.lower(F.coalesce(F.try_parse_url(name, F.lit("HOST")), name)), r"^www\.", ""
    )
    parts = docs.select(
        *document_key_columns(), domain.alias("domain"), sanitized_text()
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    return _with_repeated_windows(
        parts.withColumn("first_lines", F.array_distinct("lines"))
    ).selectExpr(
        "doc_id",
        "text_hash",
        "domain",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
        "bigint(size(lines) - size(first_lines)) AS n_dup_lines",
        """1 - ifnull(greatest(
               try_divide(size(first_lines), size(lines)),
               try_divide(octet_length(array_join(first_lines, '')), octet_length(array_join(lines, '')))
           ), 1) AS dup_line_share""",
        "bigint(size(array_distinct(flatten(transform(repeated, at -> array(at, at + 1, at + 2)))))) AS n_repeat_words",
    )


def _with_repeated_windows(parts: DataFrame) -> DataFrame:
    """Add ``repeated``: the places in ``words`` of the three-word windows that occur more than once.

    Sorting brings equal windows together. All windows are sorted as numbers, a hash above a place, which is
    cheap; the few that share a hash are then sorted as text, which is exact.
    """
    window = "words[at], words[at + 1], words[at + 2]"
    steps = {
        "hashed": f"""sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)), (word, at) -> shiftleft(xxhash64({window}), 32) | at))""",
        "suspects": """transform(
            filter(hashed, (entry, i) -> shiftright(entry ^ get(hashed, i - 1), 32) = 0
                                      OR shiftright(entry ^ get(hashed, i + 1), 32) = 0),
            entry -> int(entry & 4294967295))""",
        "spelled": f"sort_array(transform(suspects, at -> struct(concat_ws(' ', {window}) AS gram, at AS place)))",
        "repeated": """filter(spelled, (entry, i) -> entry.gram = get(spelled, i - 1).gram
                                                  OR entry.gram = get(spelled, i + 1).gram).place""",
    }
    for name, expression in steps.items():
        parts = parts.withColumn(name, F.expr(expression))
    return parts


def assess_hosts(checked: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per non-null ``domain``: its documents, those with ``failed_rules``, the shrunk rate, and the verdict."""
    hosts = materialize(
        checked.filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_prior(hosts)
    evidence = F.col("documents") + prior.weight
    rate = (F.col("failures") + prior.mean * prior.weight) / evidence
    deviation = F.sqrt(rate * (1 - rate) / (evidence + 1))
    rejected = (rate > rules.max_host_failure_rate) & (
        rate - rules.host_margin * deviation > prior.mean
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to hosts' ``failures`` among their ``documents``, by the method of moments.

    Hosts count alike, so one large host cannot make itself the norm. Their rates vary by chance and because
    hosts differ; the more of the variance that chance explains, the heavier the prior.
    """
    mean, variance, by_chance = hosts.selectExpr(
        "avg(failures / documents)",
        "var_samp(failures / documents)",
        "avg(1 / documents)",
    ).first()
    if not variance or by_chance == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
    weight = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(weight, _WEAKEST_PRIOR), _STRONGEST_PRIOR))
